"""Test the eleven standard reports against hand-calculated results. All test data is synthetic."""

from decimal import Decimal

import pytest

from roomreel.plans.housing import reports as housing
from roomreel.plans.rentals import reports as rentals
from tests.awkward_rows import payment, rental
from tests.support import ts, ordered, tuples, write_tables

TABLES = {
    "rooms": [
        (1, "A"),
        (2, "B"),
        (3, "B"),
        (4, "Empty"),
        (5, "Undated"),
        (6, "Unborn"),
    ],
    # Ages as of 2026-01-01, grouped by room: 20, 19 and 30; 21 and null; 21; null; -1; and 1 with no room.
    "students": [
        (1, "", ts("2006-01-01"), "F", 1),
        (2, "", ts("2006-01-01 00:00:01"), "M", 1),
        (3, "", ts("1995-06-01"), None, 1),
        (4, "", ts("2004-02-29"), "F", 2),
        (5, "", None, "f", 2),
        (6, "", ts("2004-12-31"), "M", 3),
        (7, "", None, "M", 5),
        (8, "", ts("2027-06-01"), "F", 6),
        (9, "", ts("2025-01-01"), "M", None),
    ],
    "category": [
        ("k", "Children"),
        ("l", "children"),
        ("d", "Drama"),
        ("e", "Drama"),
        ("n", "News"),
    ],
    "film": [
        (1, "One", ["k", "k"]),
        (2, "Two", ["d", "k"]),
        (3, "Three", ["e", "l", "?"]),
        (4, "Four", None),
    ],
    "actor": [
        (1, "Ann", "Lee"),
        (2, "Ann", "Lee"),
        (3, "Bob", "Ray"),
        (4, "Idle", "Ivy"),
    ],
    "film_actor": [(1, 1), (1, 2), (2, 2), (2, 2), (3, 3)],
    "inventory": [(10, 1), (20, 2), (21, 2), (30, 3)],
    "city": [(1, "Alba"), (2, "Alba"), (3, "Rio-Sur"), (4, "alto"), (5, "Void")],
    "rental_customer": [
        (1, 1, 1, 1),
        (2, 2, 2, 0),
        (3, 3, 3, 0),
        (4, 3, 3, 0),
        (5, 5, 4, None),
        (6, 6, 4, 2),
    ],
    "rental": [
        rental(1, 10, 1, "2025-01-01 10:00", "2025-01-01 12:00"),
        rental(2, 20, 2, "2025-01-01 10:00", "2025-01-01 11:30"),
        rental(3, 21, 5, "2025-01-01 10:00", "2025-03-01 10:00"),
        rental(4, 30, 3, "2025-01-01 10:00", "2025-01-02 10:00"),
        rental(5, 10, 4, "2025-01-05 10:00", None),
    ],
    "payment": [
        *[payment(1, 1, "2.50", "2025-01-01")] * 2,
        payment(2, 2, "4.00", "2025-01-01"),
        payment(3, 2, "-1.00", "2025-01-02"),
        payment(4, 4, "4.99", "2025-01-01"),
        payment(5, None, "99.00", "2025-01-01"),
    ],
}

EXPECTED_ORDERED = {
    housing.room_student_counts: [
        (1, "A", 3),
        (2, "B", 2),
        (3, "B", 1),
        (4, "Empty", 0),
        (5, "Undated", 1),
        (6, "Unborn", 1),
    ],
    housing.rooms_lowest_average_age: [
        (6, "Unborn", -1),
        (2, "B", 21),
        (3, "B", 21),
        (1, "A", 23),
        (4, "Empty", None),
    ],
    housing.rooms_largest_age_difference: [
        (5, "Undated", None),
        (1, "A", 11),
        (2, "B", 0),
        (3, "B", 0),
        (6, "Unborn", 0),
    ],
    rentals.films_per_category: [
        ("Children", 3),
        ("Drama", 2),
        ("children", 1),
        ("News", 0),
    ],
    rentals.films_not_in_inventory: [(4, "Four")],
    rentals.top_actors_in_children_films: [
        (1, "Ann", "Lee", 2, 1),
        (2, "Ann", "Lee", 1, 2),
    ],
    rentals.customer_activity_by_city: [
        ("Rio-Sur", 0, 2),
        ("Alba", 1, 1),
        ("Void", 0, 0),
        ("alto", 0, 0),
    ],
    # Film One counts twice due to its duplicate category code. A null total (only unreturned rentals) ranks first.
    rentals.top_category_by_hours_per_city: [
        ("Alba", "Children", 2 * 2 + 1.5),
        ("Rio-Sur", "Children", None),
    ],
}

EXPECTED_UNORDERED = {
    housing.rooms_with_mixed_sexes: [(1, "A"), (2, "B")],
    rentals.top_actors_by_rentals: [
        ("Ann", "Lee", 2 + 2),
        ("Ann", "Lee", 2 * 2),
        ("Bob", "Ray", 1),
        ("Idle", "Ivy", 0),
    ],
    # Drama totals 4.00 - 1.00 + 4.99, one cent less than Children.
    rentals.top_category_by_revenue: [("Children", 2 * Decimal("2.50") + 4 - 1)],
}


@pytest.mark.parametrize(
    "report", EXPECTED_ORDERED | EXPECTED_UNORDERED, ids=lambda report: report.__name__
)
def test_report_matches_hand_calculated_result(spark, tmp_path, report):
    result = report(spark, write_tables(tmp_path, **TABLES))
    assert (
        tuples(result) == EXPECTED_ORDERED[report]
        if report in EXPECTED_ORDERED
        else ordered(result) == EXPECTED_UNORDERED[report]
    )
