"""Character co-appearance graph: parsing, degrees, names and hop distances.

The graph arrives as adjacency lines: the first token is a character id and the
rest are the ids it appears with.  One character's list may be split over
several lines, and edges are followed in the direction they are written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomkit.functions.text import whitespace_tokens
from loomkit.operators.components import connected_components
from loomkit.operators.influence import link_influence
from loomkit.operators.lookup import attach_to_few, lookup_by_key
from loomkit.operators.ranking import rows_at_minimum
from loomkit.operators.traversal import breadth_first, edge_multiset
from loomkit.sources.tables import read_table

MAX_DEPTH = 10


def load_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "hero_links").select("line_no", "line")


def load_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "hero_names").select("hero_id", "name")


def hero_adjacency(links: DataFrame) -> DataFrame:
    """``(line_no, hero_id, neighbors)`` per line: whitespace-separated tokens,
    the first the character, the rest its neighbours in line order, repeats
    kept."""
    tokens = whitespace_tokens("line")
    return links.select(
        "line_no",
        F.get(tokens, 0).try_cast("bigint").alias("hero_id"),
        F.slice(tokens, 2, F.greatest(F.size(tokens) - 1, F.lit(0)))
        .try_cast("array<bigint>")
        .alias("neighbors"),
    )


def hero_degrees(links: DataFrame, count_empty_fields: bool = True) -> DataFrame:
    """Connections per character, summed over its lines.

    By default a line counts its space characters, i.e. its single-space
    fields minus one, so a trailing or doubled space adds one and repeated
    neighbours count.  With ``count_empty_fields=False`` only real neighbour
    tokens count.  Ids that only occur as neighbours are absent.
    """
    line = F.col("line")
    if count_empty_fields:
        hero = F.substring_index(line, " ", 1).try_cast("bigint")
        connections = F.length(line) - F.length(F.replace(line, F.lit(" "), F.lit("")))
    else:
        tokens = whitespace_tokens(line)
        hero = F.get(tokens, 0).try_cast("bigint")
        connections = F.greatest(F.size(tokens) - 1, F.lit(0))
    return (
        links.select(hero.alias("hero_id"), connections.cast("bigint").alias("c"))
        .where(F.col("hero_id").isNotNull())
        .groupBy("hero_id")
        .agg(F.sum("c").alias("connections"))
    )


def hero_neighbors_merged(adjacency: DataFrame) -> DataFrame:
    """One row per character with the neighbours of all its lines, sorted, and
    its number of lines: the vertex state a traversal works on."""
    return (
        adjacency.where(F.col("hero_id").isNotNull())
        .groupBy("hero_id")
        .agg(
            F.array_sort(F.flatten(F.collect_list("neighbors"))).alias("neighbors"),
            F.count(F.lit(1)).alias("num_lines"),
        )
    )


def hero_edges(adjacency: DataFrame) -> DataFrame:
    """Distinct directed edges ``(src, dst)`` as written; self-loops kept."""
    return edge_multiset(adjacency).select("src", "dst")


def hero_groups(adjacency: DataFrame) -> DataFrame:
    """``(hero_id, group_id, group_size)`` of every id in the lines: characters
    joined by a chain of links, whichever way each is written, share a group
    named by its smallest id.  One linked to nobody else is a group of one."""
    edges = adjacency.select("hero_id", F.explode_outer("neighbors").alias("neighbor"))
    heroes = edges.select(F.explode(F.array("hero_id", "neighbor")).alias("hero_id")).where("hero_id IS NOT NULL")
    groups = connected_components(edges, "hero_id", "neighbor").withColumnRenamed("id", "hero_id")
    named = (
        heroes.distinct()
        .join(groups, "hero_id", "left")
        .select("hero_id", F.coalesce("component_id", "hero_id").alias("group_id"))
    )
    sizes = named.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return named.join(sizes, "group_id").select("hero_id", "group_id", "group_size")


def hero_influence(adjacency: DataFrame, names: DataFrame) -> DataFrame:
    """``(hero_id, name, influence)`` of every character, neighbours without a
    line of their own included.  Links from influential characters count for
    more; how often a link is written does not matter."""
    links = hero_edges(adjacency).where("src IS NOT NULL AND dst IS NOT NULL")
    neighbours = adjacency.select(F.explode("neighbors").alias("id"))
    nodes = adjacency.select(F.col("hero_id").alias("id")).unionByName(neighbours)
    influence = link_influence(nodes.where("id IS NOT NULL").distinct(), links)
    return influence.withColumnRenamed("id", "hero_id").join(names, "hero_id", "left").select("hero_id", "name", "influence")


def most_connected_hero(degrees: DataFrame, names: DataFrame) -> DataFrame:
    """The character with the most connections (ties to the smaller id), with
    its name or null."""
    top = degrees.orderBy(F.desc("connections"), F.asc("hero_id")).limit(1)
    return attach_to_few(top, names, "hero_id", ["name"]).select(
        "hero_id", "name", "connections"
    )


def least_connected_heroes(degrees: DataFrame, names: DataFrame) -> DataFrame:
    """Every named character tied at the fewest connections; the minimum is
    taken before names are looked up, so unnamed ones just drop out."""
    return rows_at_minimum(degrees, "connections").join(names, "hero_id").select(
        "hero_id", "name", "connections"
    )


def hero_degrees_named(degrees: DataFrame, names: DataFrame) -> DataFrame:
    """Every character's connection count with its name, or null."""
    return degrees.join(names, "hero_id", "left").select("hero_id", "name", "connections")


def hero_name_lookup(names: DataFrame, hero_id: int) -> DataFrame:
    """The stored name of one character id; no row when it is absent."""
    return lookup_by_key(names, "hero_id", hero_id, ["name"])


def _starts_a_line(adjacency: DataFrame, hero_id) -> bool:
    return adjacency.where(F.col("hero_id") == F.lit(hero_id)).limit(1).count() > 0


def degrees_of_separation(
    spark: SparkSession,
    adjacency: DataFrame,
    source: int,
    target: int,
    max_depth: int = MAX_DEPTH,
    source_exists: bool | None = None,
) -> DataFrame:
    """``(distance, hits)``: the first round in which an edge from the
    frontier reaches ``target``, and how many such edges there are (repeats
    count).  No row when the target is not reached within ``max_depth``.
    ``source_exists`` skips the check that some line begins with ``source``
    when the caller already knows."""
    if source_exists is None:
        source_exists = _starts_a_line(adjacency, source)
    result = breadth_first(
        spark,
        edge_multiset(adjacency),
        source,
        max_depth,
        target=target,
        source_exists=source_exists,
    )
    rows = [] if result.hits is None else [(result.hit_distance, result.hits)]
    return spark.createDataFrame(rows, "distance int, hits bigint")


def hero_distances_from_source(
    spark: SparkSession,
    adjacency: DataFrame,
    source: int,
    max_depth: int = MAX_DEPTH,
    source_exists: bool | None = None,
) -> DataFrame:
    """``(hero_id, distance)`` of every character reachable from ``source``
    within ``max_depth`` hops, with the least number of hops."""
    if source_exists is None:
        source_exists = _starts_a_line(adjacency, source)
    result = breadth_first(
        spark,
        edge_multiset(adjacency),
        source,
        max_depth,
        source_exists=source_exists,
    )
    return result.levels.select(F.col("id").alias("hero_id"), "distance")


def default_endpoints(adjacency: DataFrame) -> tuple[int | None, int | None]:
    """Default search ends: the smallest id that begins a line and the
    largest id written as a neighbour."""
    row = adjacency.select(
        F.min("hero_id").alias("source"),
        F.max(F.array_max("neighbors")).alias("target"),
    ).first()
    return row["source"], row["target"]


# Jobs over a tables folder.


def hero_adjacency_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Returns ``line_no, hero_id, neighbors`` per graph line."""
    return hero_adjacency(load_links(spark, tables_dir))


def hero_degrees_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Returns ``hero_id, connections``: space characters summed over a character's lines."""
    return hero_degrees(load_links(spark, tables_dir))


def hero_degrees_real_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connections counting real neighbour tokens only, the out-degree the
    search follows (repeats included)."""
    return hero_degrees(load_links(spark, tables_dir), count_empty_fields=False)


def hero_neighbors_merged_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Returns ``hero_id, neighbors, num_lines``: all of a character's neighbours, sorted."""
    return hero_neighbors_merged(hero_adjacency(load_links(spark, tables_dir)))


def hero_groups_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of every character in the graph."""
    return hero_groups(hero_adjacency(load_links(spark, tables_dir)))


def hero_influence_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Returns ``hero_id, name, influence``: how central each character is to the whole graph."""
    return hero_influence(hero_adjacency(load_links(spark, tables_dir)), load_names(spark, tables_dir))


def hero_edges_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Returns ``src, dst``: distinct written edges."""
    return hero_edges(hero_adjacency(load_links(spark, tables_dir)))


def most_connected_hero_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Returns ``hero_id, name, connections`` of the most connected character."""
    return most_connected_hero(
        hero_degrees(load_links(spark, tables_dir)), load_names(spark, tables_dir)
    )


def least_connected_heroes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Returns ``hero_id, name, connections`` of every named character at the minimum."""
    return least_connected_heroes(
        hero_degrees(load_links(spark, tables_dir)), load_names(spark, tables_dir)
    )


def hero_degrees_named_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Returns ``hero_id, name, connections`` for every character."""
    return hero_degrees_named(
        hero_degrees(load_links(spark, tables_dir)), load_names(spark, tables_dir)
    )


def hero_name_lookup_job(spark: SparkSession, tables_dir: str, hero_id: int = 1) -> DataFrame:
    """Returns ``hero_id, name`` of one character."""
    return hero_name_lookup(load_names(spark, tables_dir), hero_id)


def degrees_of_separation_job(
    spark: SparkSession,
    tables_dir: str,
    source: int | None = None,
    target: int | None = None,
    max_depth: int = MAX_DEPTH,
) -> DataFrame:
    """Returns ``distance, hits``: first hop count at which an edge reaches the target, and how many edges do."""
    adjacency = hero_adjacency(load_links(spark, tables_dir))
    source_given = source is not None
    if source is None or target is None:
        first, last = default_endpoints(adjacency)
        source = source if source_given else first
        target = last if target is None else target
    # A default source begins a line by construction (or is None for no lines).
    known = None if source_given else source is not None
    return degrees_of_separation(spark, adjacency, source, target, max_depth, source_exists=known)


def hero_distances_from_source_job(
    spark: SparkSession,
    tables_dir: str,
    source: int | None = None,
    max_depth: int = MAX_DEPTH,
) -> DataFrame:
    """Returns ``hero_id, distance`` of every character within 10 hops."""
    adjacency = hero_adjacency(load_links(spark, tables_dir))
    source_given = source is not None
    if not source_given:
        source = default_endpoints(adjacency)[0]
    known = None if source_given else source is not None
    return hero_distances_from_source(spark, adjacency, source, max_depth, source_exists=known)


# DuckDB statements of the same results, over views named after the tables.

_ADJACENCY_SQL = """
SELECT line_no,
       CAST(string_split_regex(trim(line, E' \\t\\n\\r\\x0B\\x0C'), '[ \\t\\n\\r\\x0B\\x0C]+')[1] AS BIGINT) AS hero_id,
       list_transform(string_split_regex(trim(line, E' \\t\\n\\r\\x0B\\x0C'), '[ \\t\\n\\r\\x0B\\x0C]+')[2:],
                      lambda t: CAST(t AS BIGINT)) AS neighbors
FROM hero_links
"""

HERO_ADJACENCY_SQL = _ADJACENCY_SQL

HERO_DEGREES_SQL = """
SELECT CAST(split_part(line, ' ', 1) AS BIGINT) AS hero_id,
       CAST(sum(length(line) - length(replace(line, ' ', ''))) AS BIGINT) AS connections
FROM hero_links GROUP BY 1
"""

HERO_DEGREES_REAL_SQL = f"""
WITH a AS ({_ADJACENCY_SQL})
SELECT hero_id, CAST(sum(len(neighbors)) AS BIGINT) AS connections
FROM a WHERE hero_id IS NOT NULL GROUP BY hero_id
"""

HERO_DEGREES_NAMED_SQL = f"""
WITH d AS ({HERO_DEGREES_SQL})
SELECT d.hero_id, n.name, d.connections FROM d LEFT JOIN hero_names n USING (hero_id)
"""

MOST_CONNECTED_HERO_SQL = f"""
WITH d AS ({HERO_DEGREES_SQL}),
top AS (SELECT * FROM d ORDER BY connections DESC, hero_id LIMIT 1)
SELECT top.hero_id, n.name, top.connections FROM top LEFT JOIN hero_names n USING (hero_id)
"""

LEAST_CONNECTED_HEROES_SQL = f"""
WITH d AS ({HERO_DEGREES_SQL})
SELECT d.hero_id, n.name, d.connections
FROM d JOIN hero_names n USING (hero_id)
WHERE d.connections = (SELECT min(connections) FROM d)
"""

HERO_NAME_LOOKUP_SQL = """
SELECT hero_id, name FROM hero_names WHERE hero_id = 1
"""

HERO_EDGES_SQL = f"""
WITH a AS ({_ADJACENCY_SQL})
SELECT DISTINCT hero_id AS src, unnest(neighbors) AS dst FROM a
"""

HERO_NEIGHBORS_MERGED_SQL = f"""
WITH a AS ({_ADJACENCY_SQL})
SELECT hero_id, list_sort(flatten(list(neighbors))) AS neighbors, count(*) AS num_lines
FROM a GROUP BY hero_id
"""

HERO_DISTANCES_FROM_SOURCE_SQL = f"""
WITH RECURSIVE a AS ({_ADJACENCY_SQL}),
e AS (SELECT DISTINCT hero_id AS src, unnest(neighbors) AS dst FROM a),
s AS (SELECT min(hero_id) AS id FROM a),
walk(id, distance) AS (
  SELECT id, 0 FROM s
  UNION
  SELECT e.dst, walk.distance + 1 FROM walk JOIN e ON e.src = walk.id WHERE walk.distance < 10)
SELECT id AS hero_id, CAST(min(distance) AS INTEGER) AS distance FROM walk GROUP BY id
"""

DEGREES_OF_SEPARATION_SQL = f"""
WITH RECURSIVE a AS ({_ADJACENCY_SQL}),
tokens AS (SELECT hero_id AS src, unnest(neighbors) AS dst FROM a),
e AS (SELECT DISTINCT src, dst FROM tokens),
ends AS (SELECT min(hero_id) AS source, (SELECT max(dst) FROM tokens) AS target FROM a),
walk(id, distance) AS (
  SELECT source, 0 FROM ends
  UNION
  SELECT e.dst, walk.distance + 1 FROM walk JOIN e ON e.src = walk.id WHERE walk.distance < 9),
lvl AS (SELECT id, min(distance) AS d FROM walk GROUP BY id),
h AS (
  SELECT lvl.d + 1 AS distance, count(*) AS hits
  FROM tokens JOIN lvl ON tokens.src = lvl.id
  WHERE tokens.dst = (SELECT target FROM ends)
  GROUP BY lvl.d)
SELECT CAST(distance AS INTEGER) AS distance, CAST(hits AS BIGINT) AS hits
FROM h ORDER BY distance LIMIT 1
"""
