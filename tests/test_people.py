from loomkit.plans import people

SCHEMA = "person_id bigint, name string, age int, num_friends int"


def _people(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_friends_by_age_means_and_nulls(spark):
    df = _people(
        spark,
        [
            (1, "Ann", 12, 1),
            (2, "Bo", 13, 2),
            (3, "Cy", 19, 10),
            (4, "Di", 19, 11),
            (5, "Ed", 20, 5),
            (6, None, None, 7),
            (7, "Fay", 20, None),
            (3, "Cy", 19, 10),  # exact repeat counts again
        ],
    )
    got = {r.age: r.friends_avg for r in people.friends_by_age(df).collect()}
    assert got == {12: 1.0, 13: 2.0, 19: 31 / 3, 20: 5.0}


def test_teenagers_through_sql_keeps_repeats_and_names(spark):
    df = _people(
        spark,
        [(1, " Ann", 12, 1), (2, "Bo ", 13, 2), (3, "Cy", 19, 10), (3, "Cy", 19, 10), (5, "Ed", 20, 5), (6, "X", None, 1)],
    )
    got = sorted(tuple(r) for r in people.teenagers_sql(df, view="people_test").collect())
    assert got == [(2, "Bo ", 13, 2), (3, "Cy", 19, 10), (3, "Cy", 19, 10)]


def test_age_profile_rounds_half_up_exactly(spark):
    # 40 people aged 30 with 107 friends in total: mean 2.675 must give 2.68.
    rows = [(i, "p", 30, 3) for i in range(27)] + [(100 + i, "q", 30, 2) for i in range(13)]
    assert sum(r[3] for r in rows) == 107 and len(rows) == 40
    rows += [(200, "r", 31, None), (201, "s", None, 4), (202, "t", 32, -3), (203, "u", 32, -4)]
    got = [tuple(r) for r in people.people_age_profile(_people(spark, rows)).collect()]
    assert got == [(30, 40, 2.68), (31, 1, None), (32, 2, -3.5)]


def test_count_by_age_includes_null_age_and_sums_to_rows(spark):
    rows = [(1, "a", 20, 1), (2, "b", 20, 1), (3, "c", None, 1), (4, "d", 5, None)]
    got = [tuple(r) for r in people.people_count_by_age(_people(spark, rows)).collect()]
    assert got == [(None, 1), (5, 1), (20, 2)]


def test_people_under_21(spark):
    rows = [(1, "a", 20, 1), (2, "b", 21, 1), (3, "c", None, 1), (1, "a", 20, 1)]
    got = sorted(tuple(r) for r in people.people_under(_people(spark, rows)).collect())
    assert got == [(1, "a", 20, 30), (1, "a", 20, 30)]
