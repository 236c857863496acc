"""Compare the iterative graph jobs with Python reference implementations on the same rows. The names are synthetic."""

import random
import re
from collections import Counter, defaultdict
from datetime import datetime
from itertools import combinations

import numpy as np
import pytest

from roomreel.plans.housing.people import student_identity_clusters
from roomreel.plans.rentals import actors
from tests.support import ordered, run_sql, tuples, write_tables


@pytest.fixture(scope="session")
def chains(tmp_path_factory):
    """Write long path graphs with shuffled IDs, plus two hot keys: a large-cast film and a frequent birthday."""
    rng = random.Random(1)
    ids = rng.sample(range(-200, 200), 300)
    short_chain = [
        (actor, film) for film in range(12) for actor in ids[film : film + 2]
    ]
    long_chain = [
        (actor, film) for film in range(100, 290) for actor in ids[film : film + 2]
    ]
    hub_edges = [(actor, 1000) for actor in ids[12:90]] + [
        (ids[12], film) for film in (1001, 1002)
    ]
    names = ["".join(rng.choices("aAé🦉 ", k=rng.randint(0, 7))) for _ in range(260)]
    names += ["x" * length for length in range(9, 49)]
    return write_tables(
        tmp_path_factory.mktemp("chains"),
        actor=[(id, "", "") for id in ids],
        film_actor=short_chain + long_chain + hub_edges,
        students=[
            (id, name, datetime(2000, 1, 1 + (index < 60), index % 24), None, None)
            for index, (id, name) in enumerate(zip(ids, names))
        ],
    )


@pytest.fixture(params=["supplied", "awkward", "chains", "no_rows"])
def folder(request):
    return request.getfixturevalue(request.param)


def shortest_path_lengths(source, neighbours):
    distances, queue = {source: 0}, [source]
    for node in queue:
        for neighbour in neighbours[node] - distances.keys():
            distances[neighbour] = distances[node] + 1
            queue.append(neighbour)
    return distances


def reference_connected_components(neighbours):
    labels = {}
    for node in sorted(neighbours):
        if node not in labels:
            component = shortest_path_lengths(node, neighbours)
            labels |= dict.fromkeys(component, (node, len(component)))
    return sorted((node, *label) for node, label in labels.items())


def build_costar_graph(folder):
    neighbours = {
        id: set() for (id,) in tuples(run_sql("SELECT actor_id FROM actor", folder))
    }
    for a, b in tuples(
        run_sql(
            "SELECT a.actor_id, b.actor_id FROM film_actor a JOIN film_actor b USING (film_id)",
            folder,
        )
    ):
        if a in neighbours and b in neighbours:
            neighbours[a].add(b)
    return neighbours


def within_one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) <= 1
    shorter, longer = sorted((a, b), key=len)
    return any(
        longer[:index] + longer[index + 1 :] == shorter for index in range(len(longer))
    )


def test_collaboration_groups(spark, folder):
    assert ordered(
        actors.actor_collaboration_groups(spark, folder)
    ) == reference_connected_components(build_costar_graph(folder))


def test_degrees_of_separation(spark, folder):
    neighbours = build_costar_graph(folder)
    film_counts = Counter(
        actor
        for actor, _ in tuples(run_sql("SELECT DISTINCT * FROM film_actor", folder))
    )
    source_actor = min(
        neighbours, key=lambda actor: (-film_counts[actor], actor), default=None
    )
    distances = shortest_path_lengths(source_actor, neighbours) if neighbours else {}
    expected = [
        (actor, source_actor, distances.get(actor)) for actor in sorted(neighbours)
    ]
    assert ordered(actors.actor_degrees_of_separation(spark, folder)) == expected


def test_influence_matches_exact_pagerank_within_tolerance(spark, folder):
    edges = np.array(
        tuples(run_sql("SELECT DISTINCT * FROM film_actor", folder)), dtype=int
    ).reshape(-1, 2)
    (actor_ids, row_indices), (film_ids, col_indices) = (
        np.unique(values, return_inverse=True) for values in edges.T
    )
    incidence = np.zeros((len(actor_ids), len(film_ids)))
    incidence[row_indices, col_indices] = 1
    transition_matrix = (incidence / incidence.sum(axis=0)) @ (
        incidence.T / incidence.sum(axis=1)
    )
    exact_scores = np.linalg.solve(
        np.eye(len(actor_ids)) - 0.85 * transition_matrix, np.full(len(actor_ids), 0.15)
    ) / len(actor_ids)

    actual = ordered(actors.actor_influence(spark, folder))
    assert [row[:2] for row in actual] == list(zip(actor_ids, incidence.sum(axis=1)))
    assert [row[2] for row in actual] == pytest.approx(exact_scores, rel=0.001)
    assert sum(row[2] for row in actual) == pytest.approx(exact_scores.sum(), abs=1e-9)


def test_identity_clusters(spark, folder):
    neighbours = {}
    students_by_birth_date = defaultdict(list)
    for id, name, birthday in tuples(
        run_sql("SELECT id, name, birthday FROM students", folder)
    ):
        neighbours[id] = set()
        if birthday and name.strip(" "):
            students_by_birth_date[birthday.date()].append(
                (id, re.sub(" +", " ", name.lower()).strip(" "))
            )
    for candidates in students_by_birth_date.values():
        for (a, key_a), (b, key_b) in combinations(candidates, 2):
            if within_one_edit(key_a, key_b):
                neighbours[a].add(b)
                neighbours[b].add(a)
    assert ordered(
        student_identity_clusters(spark, folder)
    ) == reference_connected_components(neighbours)
