"""A toxicity classifier trained with weak supervision.

`voters` defines labeling functions that assign noisy labels to every document, `label_model` estimates their
accuracies and correlations, and `classifier` fits a linear model to the resulting posterior labels.
"""
