"""Streaming jobs for the payment feed. Delivery is at-least-once, so duplicates may arrive in any later file."""

from __future__ import annotations

from datetime import timedelta
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, lit, when

from roomreel.functions.money import MONEY_TOTAL, money_or_zero, money_sum
from roomreel.functions.temporal import hour_of
from roomreel.operators.joins import union_all
from roomreel.operators.ranking import leaders
from roomreel.plans.rentals.building_blocks import (
    get_customer_cities,
    explode_by_category,
)
from roomreel.sources.dataset import read_table
from roomreel.sources.tables import KeyedTable, Table
from roomreel.streaming.base import StreamJob, TimeSpan


class PaymentJob(StreamJob):
    """Base class for jobs that deduplicate incoming payments against a ledger of processed payments."""

    @cached_property
    def ledger(self) -> Table:
        schema = "payment_id bigint, rental_id bigint, amount decimal(18,2), payment_date timestamp_ntz"
        return Table(
            self.spark, self.path("ledger"), schema, searched_times=["payment_date"]
        )

    def history(self) -> dict[Table, str]:
        return {self.ledger: "payment_date"}

    def changes(self) -> DataFrame:
        return self.feed("payment").select(*self.ledger.columns)

    def admit(self, payments: DataFrame, span: TimeSpan, label: str) -> DataFrame:
        """Append previously unseen `payments` to the ledger and return them. `span` must cover their dates."""
        # Duplicates are exact copies with the same date, so only this span of the ledger needs to be read.
        existing_ids = self.ledger.read(where=span.holds("payment_date")).select(
            "payment_id"
        )
        deduplicated = payments.select(*self.ledger.columns).dropDuplicates(
            ["payment_id"]
        )
        self.ledger.append(
            deduplicated.join(existing_ids, "payment_id", "left_anti"), label
        )
        return self.ledger.written_as(label)


class HourlyTakings(PaymentJob):
    """Aggregates gross revenue and refunds from the `payment` stream by payment hour."""

    @cached_property
    def totals(self) -> KeyedTable:
        schema = f"hour_start timestamp_ntz, payments bigint, takings {MONEY_TOTAL}, refunds {MONEY_TOTAL}"
        return KeyedTable(self.spark, self.path("totals"), schema, key=["hour_start"])

    def store(self, batch: DataFrame, label: str) -> None:
        span = TimeSpan.of(batch, "payment_date")
        amount = col("amount")
        increments = self.admit(batch, span, label).select(
            hour_of("payment_date").alias("hour_start"),
            lit(1).alias("payments"),
            when(amount > 0, amount).alias("takings"),
            when(amount < 0, amount).alias("refunds"),
            lit(True).alias("changed"),
        )
        existing_totals = self.totals.read(
            where=span.holds("hour_start", margin=timedelta(hours=1))
        )
        totals = (
            union_all([increments, existing_totals])
            .groupBy("hour_start")
            .agg(
                F.sum("payments").alias("payments"),
                money_or_zero(F.sum("takings")).alias("takings"),
                money_or_zero(F.sum("refunds")).alias("refunds"),
                bool_or("changed").alias("changed"),
            )
        )
        self.totals.upsert(totals.filter("changed"), label)

    def result(self) -> DataFrame:
        return self.totals.read()


class CityRevenueLeaders(PaymentJob):
    """Updates each city's top categories by revenue from the `payment` stream. All other inputs are static."""

    needs_source = True
    _SCHEMA = f"city string, category_name string, revenue {MONEY_TOTAL}"

    @cached_property
    def totals(self) -> Table:
        return Table(self.spark, self.path("totals"), self._SCHEMA)

    @cached_property
    def leaders(self) -> Table:
        return Table(self.spark, self.path("leaders"), self._SCHEMA)

    @cached_property
    def rental_places(self) -> Table:
        """Lookup of each rental's city and categories, built once and sorted by ID so a batch reads only its range."""
        table = Table(
            self.spark,
            self.path("rental_places"),
            "rental_id bigint, city string, category_name string",
        )
        if not table.labels():
            rentals = read_table(self.spark, self.source, "rental")
            lookup = explode_by_category(
                rentals.join(
                    get_customer_cities(self.spark, self.source), "customer_id"
                ),
                self.source,
            )
            table.replace(lookup.select(*table.columns).orderBy("rental_id"))
        return table

    def changes(self) -> DataFrame:
        return super().changes().dropna(subset=["rental_id", "amount"])

    def store(self, batch: DataFrame, label: str) -> None:
        payments = self.admit(batch, TimeSpan.of(batch, "payment_date"), label)
        min_id, max_id = payments.agg(F.min("rental_id"), F.max("rental_id")).first()
        enriched = payments.join(
            self.rental_places.read().filter(col("rental_id").between(min_id, max_id)),
            "rental_id",
        )
        totals = (
            enriched.select("city", "category_name", col("amount").alias("revenue"))
            .unionByName(self.totals.read())
            .groupBy("city", "category_name")
            .agg(money_sum("revenue").alias("revenue"))
        )
        self.totals.replace(totals, label)
        self.leaders.replace(leaders(self.totals.read(), "revenue", by=["city"]), label)

    def result(self) -> DataFrame:
        return self.leaders.read()


class RentalPaymentMatch(PaymentJob):
    """Joins each `rental` to its `payment` rows from the following 24 hours, regardless of arrival order.

    Payments can arrive arbitrarily late, so only `settle` marks a rental as unpaid.
    """

    time_to_pay = timedelta(hours=24)
    _SCHEMA = (
        "rental_id bigint, payment_id bigint, customer_id bigint, amount decimal(18,2)"
    )

    @cached_property
    def rentals(self) -> Table:
        schema = "rental_id bigint, customer_id bigint, rental_date timestamp_ntz"
        return Table(
            self.spark, self.path("rentals"), schema, searched_times=["rental_date"]
        )

    @cached_property
    def matches(self) -> Table:
        return Table(self.spark, self.path("matches"), self._SCHEMA)

    @cached_property
    def unpaid(self) -> Table:
        return Table(self.spark, self.path("unpaid"), self._SCHEMA)

    def history(self) -> dict[Table, str]:
        return super().history() | {
            self.rentals: "rental_date",
            self.matches: "rental_id",
        }

    def changes(self) -> DataFrame:
        return union_all(
            [self.feed("rental").select(*self.rentals.columns), super().changes()]
        )

    def store(self, batch: DataFrame, label: str) -> None:
        event_time = coalesce("payment_date", "rental_date")
        is_payment = col("payment_id").isNotNull()
        if self.rentals.has(label):
            # A replayed batch skips the rentals write, so computing its span needs a separate scan.
            span = TimeSpan.of(batch, event_time)
        else:
            span = TimeSpan.during(
                lambda rows: self.rentals.append(rows.filter(~is_payment), label),
                batch,
                event_time,
            )
        new_payments = self.admit(batch.filter(is_payment), span, label)

        # Each pair is emitted once, by the batch containing whichever of its two rows arrives last.
        all_rentals = self.rentals.read(
            where=span.holds("rental_date", self.time_to_pay)
        )
        prior_payments = self.ledger.read(
            before=label, where=span.holds("payment_date", self.time_to_pay)
        )
        matches = [
            self._match(all_rentals, new_payments),
            self._match(self.rentals.written_as(label), prior_payments),
        ]
        self.matches.append(union_all(matches), label)

    def settle(self) -> None:
        """Snapshot the unmatched rentals as unpaid, overwriting the previous snapshot if it is stale."""
        label = self._settlement_label()
        self.unpaid.replace(
            self.unpaid.padded(self._unmatched(self.rentals.read())), label
        )

    def catch_up(self) -> None:
        super().catch_up()
        self.settle()

    def result(self) -> DataFrame:
        """Return all matches, plus the rentals in the latest unpaid snapshot that are still unmatched."""
        matches = self.matches.read()
        label = self._settlement_label()
        unpaid = (
            self.unpaid.written_as(label)
            if self.unpaid.has(label)
            else self._unmatched(self.unpaid.read())
        )
        return matches.unionByName(unpaid)

    def _settlement_label(self) -> str:
        """Build a label from the latest rentals and matches writes. An unpaid snapshot with this label is current."""
        return ".".join(
            ["after", *self.rentals.labels()[-1:], *self.matches.labels()[-1:]]
        )

    def _unmatched(self, rentals: DataFrame) -> DataFrame:
        return rentals.join(
            self.matches.read().select("rental_id").distinct(), "rental_id", "left_anti"
        )

    def _match(self, rentals: DataFrame, payments: DataFrame) -> DataFrame:
        rental_date = col("rental_date")
        in_payment_window = col("payment_date").between(
            rental_date, rental_date + self.time_to_pay
        )
        return payments.join(rentals, "rental_id").filter(in_payment_window)
