"""Streaming jobs for rentals, which may arrive out of order."""

from __future__ import annotations

from datetime import timedelta
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_add,
    date_sub,
    desc,
    explode,
    lit,
)

from roomreel.functions.temporal import week_of
from roomreel.operators.intervals import sessionize
from roomreel.operators.ranking import top_n_per_group
from roomreel.sources.dataset import read_table
from roomreel.sources.scratch import materialize
from roomreel.sources.tables import KeyedTable, Table
from roomreel.streaming.base import StreamJob, TimeSpan


class CustomerVisits(StreamJob):
    """Sessionizes each customer's `rental` rows into visits, separated by gaps of more than 30 minutes.

    A late rental may extend a visit or merge two. Spark's session windows support unbounded lateness
    only by emitting every visit in every batch. Instead, each batch is merged with its customers' stored visits
    in the same time range, and only the changes are written.
    """

    gap_minutes = 30

    @cached_property
    def visits(self) -> KeyedTable:
        schema = (
            "customer_id bigint, start timestamp_ntz, end timestamp_ntz, events bigint"
        )
        return KeyedTable(
            self.spark, self.path("visits"), schema, key=["start", "end", "customer_id"]
        )

    def changes(self) -> DataFrame:
        event_time = col("rental_date")
        rentals = self.feed("rental").withColumns(
            {"start": event_time, "end": event_time, "events": lit(1)}
        )
        return rentals.select(*self.visits.columns)

    def store(self, batch: DataFrame, label: str) -> None:
        within_gap = TimeSpan.of(batch, "start").meets(
            "start", "end", margin=timedelta(minutes=self.gap_minutes)
        )
        existing_visits = materialize(
            self.visits.read_matching(
                batch.select("customer_id").distinct(), within_gap
            )
        )
        merged_visits = sessionize(
            existing_visits.unionByName(batch), "customer_id", self.gap_minutes
        )
        changes = (
            merged_visits.join(
                existing_visits.withColumnRenamed("events", "had"),
                self.visits.key,
                "full",
            )
            .filter(~col("events").eqNullSafe(col("had")))
            .withColumn("superseded", col("events").isNull())
        )
        self.visits.upsert(changes, label, removed="superseded")

    def result(self) -> DataFrame:
        return self.visits.read().toDF(
            "customer_id", "visit_start", "visit_end", "rentals"
        )


class TrendingFilms(StreamJob):
    """Ranks films by `rental` count over four-week sliding windows starting every Monday. The inventory is static.

    Each batch appends its counts per week and film to a table, which is then used to re-rank the affected windows.
    """

    needs_source = True
    weeks = 4
    chart_length = 10

    @cached_property
    def weekly_counts(self) -> Table:
        return Table(
            self.spark,
            self.path("weekly_counts"),
            "week date, film_id bigint, rentals bigint",
        )

    @cached_property
    def charts(self) -> KeyedTable:
        schema = "window_start date, position int, film_id bigint, rentals bigint"
        return KeyedTable(
            self.spark, self.path("charts"), schema, key=["window_start", "position"]
        )

    def history(self) -> dict[Table, str]:
        return {self.weekly_counts: "week"}

    def changes(self) -> DataFrame:
        return self.feed("rental").select(
            "inventory_id", week_of("rental_date").alias("week")
        )

    def store(self, batch: DataFrame, label: str) -> None:
        total_rentals = F.sum("rentals").alias("rentals")
        item_counts = batch.groupBy("week", "inventory_id").agg(
            count("*").alias("rentals")
        )
        counts_with_films = item_counts.join(
            read_table(self.spark, self.source, "inventory"), "inventory_id"
        )
        self.weekly_counts.append(
            counts_with_films.groupBy("week", "film_id").agg(total_rentals), label
        )

        affected_weeks = TimeSpan.of(self.weekly_counts.written_as(label), "week")
        window_margin = timedelta(weeks=self.weeks - 1)
        window_starts = (
            date_sub("week", 7 * week_offset) for week_offset in range(self.weeks)
        )
        window_counts = (
            self.weekly_counts.read()
            .filter(affected_weeks.holds("week", window_margin))
            .withColumn("window_start", explode(array(*window_starts)))
            .withColumn("last_week", date_add("window_start", window_margin.days))
            .filter(affected_weeks.meets("window_start", "last_week"))
            .groupBy("window_start", "film_id")
            .agg(total_rentals)
        )
        # A window's ranking never shrinks, so upserting by position leaves no stale rows.
        rankings = top_n_per_group(
            window_counts,
            self.chart_length,
            by=["window_start"],
            order=[desc("rentals"), "film_id"],
        )
        self.charts.upsert(rankings, label)

    def result(self) -> DataFrame:
        return self.charts.read()
