"""Visits, keywords and recommendations on small tables, against plain loops."""

import math
import random
import re
from collections import Counter
from datetime import datetime, timedelta

from loomkit.plans.keywords import book_keywords
from loomkit.plans.recommendations import movie_recommendations
from loomkit.plans.visits import host_visits

START = datetime(2024, 1, 1, 0, 50)
REQUEST = "host string, event_time timestamp, endpoint string, status int"


def test_visits_cross_hours_and_end_after_the_gap(spark):
    minutes = [0, 15, 45, 75, 106, 300, 330, 361]
    rows = [("a.b.c", START + timedelta(minutes=m), "/x" if m % 2 else "", 500 if m == 15 else 200) for m in minutes]
    rows += [("a.b.c", START, "", None), ("", START, "/x", 200), ("d.e.f", None, "/x", 200)]
    random.Random(0).shuffle(rows)
    found = sorted(tuple(r) for r in host_visits(spark.createDataFrame(rows, REQUEST)).collect())
    at = lambda m: START + timedelta(minutes=m)
    assert found == [
        ("a.b.c", at(0), at(75), 5, 2, 1),
        ("a.b.c", at(106), at(106), 1, 1, 0),
        ("a.b.c", at(300), at(330), 2, 1, 0),
        ("a.b.c", at(361), at(361), 1, 1, 0),
    ]


def test_visits_of_random_requests(spark):
    rng = random.Random(1)
    rows = [
        (f"h.{rng.randrange(3)}.x", START + timedelta(minutes=rng.randrange(3000)), f"/{rng.randrange(4)}", rng.choice([200, 404]))
        for _ in range(400)
    ]
    want = []
    for row in sorted(rows):
        if not want or want[-1][0][0] != row[0] or row[1] - want[-1][-1][1] > timedelta(minutes=30):
            want.append([])
        want[-1].append(row)
    want = [(v[0][0], v[0][1], v[-1][1], len(v), len({r[2] for r in v}), sum(r[3] >= 400 for r in v)) for v in want]
    assert sorted(tuple(r) for r in host_visits(spark.createDataFrame(rows, REQUEST)).collect()) == want


def test_keywords(spark):
    lines = [(1, "The cat, the CAT and the hat"), (1, None), (2, "the dog"), (2, "dog the hat"), (3, "... "), (4, "the")]
    words = {}
    for book, text in lines:
        words.setdefault(book, Counter()).update(re.findall(r"\w+", (text or "").lower()))
    words = {book: counts for book, counts in words.items() if counts}
    want = []
    for book, counts in words.items():
        books = {w: sum(w in other for other in words.values()) for w in counts}
        rows = [(-round(n * math.log((len(words) + 1) / (books[w] + 1)), 6), -n, w) for w, n in counts.items()]
        want += [(book, i + 1, w, -n, books[w], -x) for i, (x, n, w) in enumerate(sorted(rows)[:2])]
    found = book_keywords(spark.createDataFrame(lines, "book_id bigint, text string"), k=2)
    assert sorted(tuple(r) for r in found.collect()) == sorted(want)


def test_recommendations_leave_out_what_the_user_has(spark):
    ratings = [(1, 10, 5), (1, 10, 4), (1, 11, 2), (1, 13, None), (2, 11, None), (3, 10, 1)]
    neighbours = [(10, 12, 0.9), (11, 12, 0.6), (10, 13, 0.8), (10, 11, 0.7), (12, 10, 0.9)]
    found = movie_recommendations(
        spark.createDataFrame(ratings, "user_id bigint, movie_id bigint, rating int"),
        spark.createDataFrame(neighbours, "movie_id bigint, similar_id bigint, score double"),
        spark.createDataFrame([(12, "Twelve")], "movie_id bigint, title string"),
        k=2,
    )
    mean = round((0.9 * 9 + 0.6 * 2) / (0.9 * 2 + 0.6), 4)
    assert sorted(tuple(r) for r in found.collect()) == [
        (1, 1, 12, "Twelve", mean, 3),
        (3, 1, 11, None, 1.0, 1),
        (3, 2, 12, "Twelve", 1.0, 1),
    ]
