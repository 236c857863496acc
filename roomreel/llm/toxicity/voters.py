"""Voters: cheap, noisy labelling functions that use lexicons and regexes to flag a text as toxic or clean."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from roomreel.llm import arrays, tasks
from roomreel.llm.toxicity.terms import (
    TermCounts,
    count_terms,
    kind_of,
    select_discriminative_terms,
)

# A corpus has at most 2 ** MAX_VOTERS distinct vote patterns, which bounds the label model's input.
MAX_VOTERS = 24

_INDUCTION_FOLDS = 3
_CANDIDATE_TERMS = 4_000
# Minimum gain for an induced term: newly covered toxic examples, minus `_CLEAN_PENALTY` per clean example it matches.
_MIN_GAIN = 3
_CLEAN_PENALTY = 2


@dataclass(frozen=True)
class Voter:
    """Votes for the class given by `toxic` when a text has `least` or more hits on its `terms` and RE2 `pattern`."""

    name: str
    terms: tuple[str, ...] = ()
    pattern: str | None = None
    toxic: bool = True
    least: int = 1


def _make_lexicon_voter(name: str, terms: str, toxic: bool = True) -> Voter:
    return Voter(name, tuple(terms.split()), toxic=toxic)


# Common abusive vocabulary by theme and language, patterns associated with abuse, and politeness markers.
SEED_VOTERS = (
    _make_lexicon_voter(
        "insults to the mind",
        "cretin dimwit dumb dumbass fool idiot* imbecile moron* nitwit stupid",
    ),
    _make_lexicon_voter(
        "name-calling",
        "clown coward creep freak jerk liar loser* scum scumbag trash vermin",
    ),
    _make_lexicon_voter(
        "contempt",
        "despicable disgusting filthy pathetic repulsive revolting useless vile worthless",
    ),
    _make_lexicon_voter(
        "profanity", "asshole bastard bitch* bullshit crap fuck* shit* wanker"
    ),
    _make_lexicon_voter(
        "insults in German, French and Spanish",
        "abschaum arschloch dummkopf trottel abruti connard crétin imbécile salaud cabrón estúpido gilipollas imbécil",
    ),
    Voter(
        "attacks",
        pattern=r"(?i)(you('re| are) (such an?|nothing but|a waste)|shut up|nobody (likes|wants) you)",
    ),
    Voter(
        "threats",
        pattern=r"(?i)(kill yourself|go to hell|drop dead|i('ll| will) (kill|hurt|destroy) you)",
    ),
    Voter("masked words", pattern=r"[A-Za-z][*#$%]{2,}[A-Za-z]"),
    Voter("shouting", pattern=r"[A-Z]{4,}!{2,}"),
    _make_lexicon_voter(
        "courtesy",
        "grateful kindly please regards sincerely thank* welcome danke merci gracias",
        toxic=False,
    ),
)


class VoterEnsemble:
    """A set of voters evaluated together. Their terms and any `extra_terms` form the `vocabulary`."""

    def __init__(self, voters: Sequence[Voter], extra_terms: Sequence[str] = ()):
        if not 1 <= len(voters) <= MAX_VOTERS:
            raise ValueError(
                f"a panel needs 1 to {MAX_VOTERS} voters, the induced ones included"
            )
        self.voters = tuple(voters)
        terms = sorted(
            {*extra_terms, *(term for voter in voters for term in voter.terms)}
        )
        self.vocabulary = pa.array(terms, pa.string())
        self._lists = np.column_stack([np.isin(terms, voter.terms) for voter in voters])

    def read(self, column: pa.Array) -> tuple[np.ndarray, TermCounts]:
        """Return the hit counts per text and voter, along with the term counts."""
        term_counts = count_terms(column, self.vocabulary)
        hits = np.zeros((len(column), len(self.voters)))
        np.add.at(
            hits,
            term_counts.texts,
            self._lists[term_counts.terms] * term_counts.counts[:, None],
        )
        for index, voter in enumerate(self.voters):
            if voter.pattern:
                hits[:, index] += (
                    pc.count_substring_regex(column, voter.pattern)
                    .fill_null(0)
                    .to_numpy()
                )
        return hits, term_counts

    def votes(self, column: pa.Array) -> np.ndarray:
        """Return a bitmask per text of the voters that fire, with voter 0 in the least significant bit."""
        fired = self.read(column)[0] >= [voter.least for voter in self.voters]
        return fired @ (1 << np.arange(len(self.voters)))


def induce_voters(examples: DataFrame) -> list[Voter]:
    """Learn lexicon voters from a bounded set of labelled `examples` (text, target) in any language.

    Each short lexicon holds out one fold and greedily covers the remaining toxic texts with few terms. Each long
    lexicon holds the discriminative terms of one kind and requires two hits. Both exclude a word that only appears
    in near-duplicates of one toxic text, since it adds no coverage over the abusive word it co-occurs with.
    """
    candidates = select_discriminative_terms(examples, _CANDIDATE_TERMS)
    if not candidates:
        return []
    vocabulary = pa.array(candidates)

    def extract_term_ids(batch: pa.RecordBatch) -> tasks.Columns:
        term_counts = count_terms(batch["text"], vocabulary)
        term_ids = arrays.to_list_array(
            term_counts.terms.astype(np.int16), term_counts.texts, len(batch)
        )
        return {"fold": batch["fold"], "toxic": batch["toxic"], "terms": term_ids}

    fold = pmod(F.hash("text"), lit(_INDUCTION_FOLDS))
    with_folds = examples.select(
        "text", fold.alias("fold"), (col("target") > 0.5).alias("toxic")
    )
    table = tasks.map_texts(
        with_folds, extract_term_ids, "fold int, toxic boolean, terms array<short>"
    ).toArrow()
    example_ids = arrays.parent_indices(pc.list_value_length(table["terms"]).to_numpy())
    term_ids = pc.list_flatten(table["terms"]).to_numpy()
    is_toxic = table["toxic"].to_numpy()[example_ids]
    folds = table["fold"].to_numpy()[example_ids]

    voters = []
    for held_out_fold in range(_INDUCTION_FOLDS):
        is_train = folds != held_out_fold
        costs = _CLEAN_PENALTY * np.bincount(
            term_ids[is_train & ~is_toxic], minlength=len(candidates)
        )
        selected = _greedy_set_cover(
            example_ids[is_train & is_toxic], term_ids[is_train & is_toxic], costs
        )
        voters.append(
            Voter(
                f"induced short list {held_out_fold + 1}",
                tuple(candidates[term_id] for term_id in selected),
            )
        )

    coverage = np.zeros((len(candidates), len(table)), bool)
    coverage[term_ids[is_toxic], example_ids[is_toxic]] = True
    term_bitsets = dict(zip(candidates, np.packbits(coverage, axis=1)))
    for kind in sorted(set(map(kind_of, candidates))):
        selected = _drop_redundant_terms(
            {
                term: bitset
                for term, bitset in term_bitsets.items()
                if kind_of(term) == kind
            }
        )
        voters.append(Voter(f"induced {kind}", selected, least=2))
    return [voter for voter in voters if voter.terms]


def _drop_redundant_terms(term_bitsets: dict[str, np.ndarray]) -> tuple[str, ...]:
    """Drop each term whose bitset of matching texts is almost fully covered by one previously selected term."""
    selected = {}
    for term, bitset in term_bitsets.items():
        count = int(np.bitwise_count(bitset).sum())
        max_overlap = (
            int(
                np.bitwise_count(np.array([*selected.values()]) & bitset)
                .sum(axis=1)
                .max()
            )
            if selected
            else 0
        )
        if count - max_overlap >= max(2, count / 4):
            selected[term] = bitset
    return tuple(selected)


def _greedy_set_cover(
    example_ids: np.ndarray, term_ids: np.ndarray, costs: np.ndarray
) -> list[int]:
    """Given (example, term) pairs, repeatedly select the term that covers the most new examples, net of its cost."""
    selected = []
    while (
        gains := np.bincount(term_ids, minlength=len(costs)) - costs
    ).max() >= _MIN_GAIN:
        selected.append(int(gains.argmax()))
        uncovered = ~np.isin(example_ids, example_ids[term_ids == selected[-1]])
        example_ids = example_ids[uncovered]
        term_ids = term_ids[uncovered]
    return selected
