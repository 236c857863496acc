"""Top-N film recommendations per customer.

Customers are clustered into a few topics, each a probability distribution over films (a mixture of
multinomials), and are recommended the most probable films of their topic that they have not rented. No customer
is scored against the full catalogue: training and inference are both linear in the size of the rental history.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_max,
    array_position,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    count_distinct,
    desc,
    explode,
    greatest,
    least,
    lit,
    log,
    log1p,
    pmod,
    posexplode,
    sequence,
    try_divide,
    when,
    xxhash64,
)

from roomreel.functions.temporal import timestamp_literal
from roomreel.models.quality import report_metrics
from roomreel.operators.joins import join_skewed, disable_broadcast, union_all
from roomreel.operators.ordered import OrderedGroups
from roomreel.operators.ranges import explode_range
from roomreel.operators.ranking import top_n_per_group
from roomreel.session import compute_partition_count
from roomreel.sources import files, scratch
from roomreel.sources.dataset import Source, read_tables
from roomreel.sources.tables import Table

_NUM_TOPICS = 16
_NUM_ITERATIONS = 3
# Pseudo-count per film that smooths each topic toward overall popularity.
_PRIOR_PER_FILM = 0.5
# Topic ID reserved for the popularity baseline, which ranks films by distinct customer count.
_POPULARITY_TOPIC = _NUM_TOPICS
# Number of top-ranked films per topic to broadcast.
_TOP_PLACES = 1000
# Accounts with more rentals than this are salted across several blocks for training.
_PART_RENTALS = 10_000
# Blocks are several times the usual partition size, since a film's counts are replicated to every block containing it.
_TASK_SHARES_PER_BLOCK = 4


class TopicModel:
    """A model persisted in a folder: each customer's topic (column `taste`) and a ranking of all films per topic."""

    def __init__(self, spark: SparkSession, folder: str):
        def open_table(name: str, schema: str) -> Table:
            return Table(spark, files.join(folder, name), schema)

        self.customers = open_table(
            "customers", "customer_id bigint, taste int, films bigint"
        )
        self.charts = open_table(
            "charts", "taste int, place bigint, film_id bigint, score double"
        )

    def train(self, history: DataFrame, saturation: float) -> None:
        """Fit and save the model. `history` has the number of `rentals` per `customer_id` and `film_id`.

        Each of an account's n rentals has weight 1 / (1 + n / `saturation`). This keeps the total weight of every
        account, including the shared walk-in account, below `saturation`.
        """
        totals = history.groupBy("customer_id").agg(F.sum("rentals").alias("total"))
        weight = col("rentals") / (1 + col("total") / saturation)
        num_blocks = compute_partition_count(
            history.sparkSession, history.count() // _TASK_SHARES_PER_BLOCK
        )
        num_salts = least(ceil(col("total") / _PART_RENTALS), lit(num_blocks)).alias(
            "parts"
        )

        def get_block_id(salt: Column) -> Column:
            return (
                pmod(F.hash("customer_id") + salt.cast("bigint"), lit(num_blocks))
                .cast("int")
                .alias("block")
            )

        weighted = join_skewed(history, totals, "customer_id").select(
            get_block_id(pmod(xxhash64("film_id"), num_salts)),
            "customer_id",
            num_salts,
            "film_id",
            weight.alias("weight"),
        )
        # Partition the history once. Each iteration shuffles only the topic assignments and film counts a block needs.
        with scratch.cache_partitioned_by_block(
            scratch.materialize(weighted), num_blocks, "block", "customer_id"
        ) as cached:
            film_blocks = scratch.materialize(
                cached.groupBy("film_id").agg(collect_set("block").alias("block"))
            )

            def join_by_block(df: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
                return df.join(
                    disable_broadcast(lookup.repartitionById(num_blocks, "block")),
                    ["block", key],
                )

            assigned = cached.withColumn(
                "taste", pmod(xxhash64("customer_id"), lit(_NUM_TOPICS)).cast("int")
            )
            for _ in range(_NUM_ITERATIONS):
                counts = _TopicCounts(assigned)
                films = counts.films.join(film_blocks, "film_id").withColumn(
                    "block", explode("block")
                )
                customers = scratch.materialize(
                    counts.reassign(join_by_block(assigned, films, "film_id"))
                )
                replicated = customers.withColumn(
                    "part", explode(sequence(lit(0), col("parts") - 1))
                )
                topics = replicated.select(
                    get_block_id(col("part")), "customer_id", "taste"
                )
                assigned = join_by_block(cached, topics, "customer_id")
            scores = _TopicCounts(assigned).film_scores()

        rankings = OrderedGroups.of(scores, ["taste"], [desc("score"), "film_id"])
        self.customers.replace(customers.drop("parts"))
        self.charts.replace(rankings.with_row_number("place").rows)

    def recommend(
        self, history: DataFrame, count: int, customers: DataFrame | None = None
    ) -> DataFrame:
        """Return each customer's top `count` films not in `history`, with their `position` and `score`."""
        customers = self.customers.read() if customers is None else customers
        # For a customer with n rented films, the top n + `count` ranks contain at least `count` unseen ones. Most customers
        # need only the fixed-size top of their ranking, which is broadcast. Heavy renters need a deeper search.
        customers = customers.withColumn("depth", col("films") + count)
        is_heavy_renter = col("depth") > _TOP_PLACES
        return union_all(
            top_n_per_group(unseen, count, ["customer_id"], ["place"]).select(
                "customer_id", "position", "film_id", "score"
            )
            for unseen in (
                self._unseen_at_the_top(history, customers.filter(~is_heavy_renter)),
                self._unseen_at_any_depth(history, customers.filter(is_heavy_renter)),
            )
        )

    def _unseen_at_the_top(self, history: DataFrame, customers: DataFrame) -> DataFrame:
        """Return each customer's unseen films up to rank `depth`, using a broadcast join to avoid shuffling them."""
        top_films = self.charts.read().filter(col("place") <= _TOP_PLACES)
        seen = (
            history.join(broadcast(top_films.select("film_id")), "film_id", "left_semi")
            .groupBy("customer_id")
            .agg(collect_set("film_id").alias("seen"))
        )
        return (
            customers.join(disable_broadcast(seen), "customer_id", "left")
            .withColumn("place", explode(sequence(lit(1), "depth")))
            .join(broadcast(top_films), ["taste", "place"])
            .filter(col("seen").isNull() | ~array_contains("seen", col("film_id")))
        )

    def _unseen_at_any_depth(
        self, history: DataFrame, customers: DataFrame
    ) -> DataFrame:
        """Return each customer's unseen films up to rank `depth`, distributing a customer's candidates across tasks."""
        max_depths = customers.groupBy("taste").agg(F.max("depth").alias("deepest"))
        rankings = (
            self.charts.read()
            .join(broadcast(max_depths), "taste")
            .filter(col("place") <= col("deepest"))
        )
        ranks = explode_range(customers, "place", lit(1).cast("bigint"), col("depth"))
        candidates = disable_broadcast(ranks).join(rankings, ["taste", "place"])
        return candidates.join(history, ["customer_id", "film_id"], "left_anti")


class _TopicCounts:
    """Weighted rental counts per film and topic."""

    def __init__(self, assigned: DataFrame):
        topic_sums = (
            F.sum(when(col("taste") == topic, col("weight")).otherwise(0.0))
            for topic in range(_NUM_TOPICS)
        )
        films = scratch.save(
            assigned.groupBy("film_id").agg(
                array(*topic_sums).alias("by_taste"),
                F.sum("weight").alias("overall"),
                F.count("*").alias("audience"),
            ),
            count=F.count("*"),
            by_taste=array(
                *(F.sum(col("by_taste")[topic]) for topic in range(_NUM_TOPICS))
            ),
        )
        topic_totals = [total or 0.0 for total in films.measures["by_taste"]]
        prior_total = films.measures["count"] * _PRIOR_PER_FILM
        self.films = films.rows.withColumn(
            "prior", col("overall") * (prior_total / (sum(topic_totals) or 1))
        )
        self.totals = [total + prior_total for total in topic_totals]

    def reassign(self, history_with_counts: DataFrame) -> DataFrame:
        """Return each customer's most likely topic, using leave-one-out counts so assignments do not get stuck.

        `history_with_counts` is the topic-assigned history joined with `films`.
        """

        def log_likelihood(topic: int) -> Column:
            """Compute the log-likelihood, omitting the prior term that is constant across topics."""
            own_weight = when(col("taste") == topic, col("weight")).otherwise(0)
            other_weight = greatest(col("by_taste")[topic] - own_weight, lit(0.0))
            gain = F.sum(col("weight") * log1p(other_weight / col("prior")))
            return gain - F.sum("weight") * log(lit(self.totals[topic]))

        def argmax(scores: Column) -> Column:
            return (array_position(scores, array_max(scores)) - 1).cast("int")

        # Log-likelihoods are summed across blocks only for accounts that span several blocks.
        is_single_block = col("parts") == 1
        scores = col("fits")
        total_scores = array(*(F.sum(scores[topic]) for topic in range(_NUM_TOPICS)))
        return (
            history_with_counts.groupBy("block", "customer_id", "parts")
            .agg(
                array(*map(log_likelihood, range(_NUM_TOPICS))).alias("fits"),
                F.count("*").alias("films"),
            )
            .withColumns(
                {
                    "taste": when(is_single_block, argmax(scores)),
                    "fits": when(~is_single_block, scores),
                }
            )
            .groupBy("customer_id", "parts")
            .agg(
                coalesce(F.max("taste"), argmax(total_scores)).alias("taste"),
                F.sum("films").alias("films"),
            )
        )

    def film_scores(self) -> DataFrame:
        """Return each film's `score` for every topic, including the popularity baseline."""
        probabilities = (
            (col("by_taste")[topic] + col("prior")) / total
            for topic, total in enumerate(self.totals)
        )
        scores = array(*probabilities, col("audience").cast("double"))
        return self.films.select("film_id", posexplode(scores).alias("taste", "score"))


def recommend_films(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    cutoff: date = date(2025, 10, 1),
    count: int = 10,
    saturation: float = 100.0,
) -> DataFrame:
    """Train on rentals before `cutoff`, save the model to `output`, and recommend unseen films to each customer.

    Later rentals are a holdout set, used only to report the hit rate (the fraction of returning customers who
    rented a recommended film) alongside that of the popularity baseline.
    """
    output = output or scratch.new_scratch_path(spark, "taste-model")
    rental, inventory = read_tables(spark, source, "rental", "inventory")
    film_rentals = rental.join(inventory, "inventory_id")
    is_history = col("rental_date") < timestamp_literal(cutoff)
    history = scratch.materialize(
        film_rentals.filter(is_history)
        .groupBy("customer_id", "film_id")
        .agg(F.count("*").alias("rentals"))
    )

    TopicModel(spark, output).train(history, saturation)
    model = TopicModel(spark, output)
    recommendations = scratch.materialize(model.recommend(history, count))

    holdout = scratch.materialize(
        film_rentals.filter(~is_history).select("customer_id", "film_id").distinct()
    )
    returning = model.customers.read().join(
        holdout.select("customer_id").distinct(), "customer_id", "left_semi"
    )
    baseline = model.recommend(
        history, count, returning.withColumn("taste", lit(_POPULARITY_TOPIC))
    )
    report_metrics(
        "the film recommendations",
        _compute_hit_rates(returning, holdout, recommendations, baseline),
        output,
    )
    return recommendations


def _compute_hit_rates(
    returning: DataFrame,
    holdout: DataFrame,
    recommendations: DataFrame,
    baseline: DataFrame,
) -> DataFrame:
    def hit_rate(predictions: DataFrame) -> Column:
        hits = predictions.join(holdout, ["customer_id", "film_id"], "left_semi")
        return try_divide(
            hits.select(count_distinct("customer_id")).scalar(),
            col("returning_customers"),
        )

    totals = returning.agg(F.count("*").alias("returning_customers"))
    return totals.withColumns(
        {
            "hit_share": hit_rate(recommendations),
            "popularity_hit_share": hit_rate(baseline),
        }
    )
