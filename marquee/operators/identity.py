"""Resolution of person-id merges: every retired id to its final id.

The merge log is a functional graph (each id has at most one current redirect). Final
ids are found by pointer doubling: each round joins the table of jumps with itself,
so an id ``2^k`` redirects away is reached after ``k`` rounds and chains of any length
resolve in logarithmically many rounds. Ids whose walk enters a loop never reach a
final id; for them the smallest id on the loop is found by doubling a running minimum.
Each round's table is checkpointed to the shared folder, cutting the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.joins import broadcast_if_small
from marquee.sources import tables
from marquee.workspace import ensure_checkpoint_dir


def current_redirects(redirects: DataFrame) -> DataFrame:
    """``(id, nxt)``: the latest redirect of every retired id; NULL ``nxt`` when the
    latest redirect points the id at itself (not redirected)."""
    latest = (redirects.groupBy("from_person_id")
              .agg(F.max_by("to_person_id", "merged_at").alias("to")))
    return latest.select(F.col("from_person_id").alias("id"),
                         F.when(F.col("to") != F.col("from_person_id"), F.col("to"))
                         .alias("nxt"))


def _jump(state: DataFrame) -> DataFrame:
    """One doubling round: every unresolved id jumps to the target of its target."""
    done = state.where(F.col("term"))
    active = state.where(~F.col("term")).alias("a")
    table = state.select(F.col("id").alias("j_id"), F.col("ptr").alias("j_ptr"),
                         F.col("hops").alias("j_hops"), F.col("mn").alias("j_mn"),
                         F.col("term").alias("j_term"))
    moved = active.join(table, F.col("a.ptr") == F.col("j_id"), "inner").select(
        F.col("a.id").alias("id"), F.col("j_ptr").alias("ptr"),
        (F.col("a.hops") + F.col("j_hops")).alias("hops"),
        F.least(F.col("a.mn"), F.col("j_mn")).alias("mn"),
        F.col("j_term").alias("term"))
    return done.unionByName(moved)


def resolve_person_ids(spark: SparkSession, redirects: DataFrame) -> DataFrame:
    """``(person_id, terminal_person_id, hops, in_cycle)`` for every retired id."""
    ensure_checkpoint_dir(spark)
    edges = current_redirects(redirects).checkpoint()
    heads = edges.where(F.col("nxt").isNotNull()).select(F.col("id").alias("h"))
    init = (edges.join(heads, F.col("nxt") == F.col("h"), "left")
            .select("id",
                    F.coalesce(F.col("nxt"), F.col("id")).alias("ptr"),
                    F.when(F.col("nxt").isNull(), 0).otherwise(1).cast("bigint").alias("hops"),
                    F.col("id").alias("mn"),
                    (F.col("nxt").isNull() | F.col("h").isNull()).alias("term")))
    state = init.checkpoint()
    active = state.where(~F.col("term")).count()
    rounds = 0
    while active:
        state = _jump(state).checkpoint()
        rounds += 1
        remaining = state.where(~F.col("term")).count()
        if remaining == active:
            break
        active = remaining
    # Ids left are in loops or lead into one. Keep doubling until a jump spans at least
    # as many ids as remain, so every pointer sits on its loop and every running
    # minimum covers the whole loop.
    while active and 2 ** rounds < active:
        state = _jump(state).checkpoint()
        rounds += 1
    loop_min = state.select(F.col("id").alias("l_id"), F.col("mn").alias("l_mn"))
    cyclic = (state.where(~F.col("term"))
              .join(loop_min, F.col("ptr") == F.col("l_id"))
              .select("id", F.col("l_mn").alias("terminal"), F.lit(None).cast("int")
                      .alias("hops"), F.lit(True).alias("in_cycle")))
    resolved = state.where(F.col("term")).select(
        "id", F.col("ptr").alias("terminal"), F.col("hops").cast("int").alias("hops"),
        F.lit(False).alias("in_cycle"))
    return resolved.unionByName(cyclic).select(
        F.col("id").alias("person_id"), F.col("terminal").alias("terminal_person_id"),
        "hops", "in_cycle")


def resolved_person_rows(feed: DataFrame, resolved: DataFrame) -> DataFrame:
    """Update rows and distinct source ids per final person id.

    The feed is first reduced to one row per raw id (partial aggregation absorbs the
    hot person), so the join with the merge map touches distinct ids, not rows.
    """
    per_id = feed.groupBy("person_id").agg(F.count(F.lit(1)).alias("_rows"))
    mapping = resolved.select("person_id", F.col("terminal_person_id").alias("_to"))
    joined = per_id.join(broadcast_if_small(mapping), "person_id", "left")
    final = F.coalesce(F.col("_to"), F.col("person_id"))
    return (joined.groupBy(final.alias("person_id"))
            .agg(F.count(F.lit(1)).alias("source_ids"), F.sum("_rows").alias("rows")))


def person_merge_audit(redirects: DataFrame, resolved: DataFrame, feed: DataFrame) -> DataFrame:
    """Each logged merge with what is odd about it: ``superseded`` by a later one of the same
    id, ``loops`` (following the current merges never ends), or ``target_active`` (its
    target got updates after the merge).

    ``resolved`` is the result of ``resolve_person_ids``. The feed is reduced to the last
    update of each person before the join.
    """
    merges = redirects.groupBy("from_person_id", "to_person_id", "merged_at").agg(
        F.count(F.lit(1)).alias("times_logged"))
    latest = redirects.groupBy("from_person_id").agg(F.max("merged_at").alias("_latest"))
    walks = resolved.select(F.col("person_id").alias("from_person_id"), "in_cycle")
    last_update = feed.groupBy(F.col("person_id").alias("to_person_id")).agg(
        F.max("updated_at").alias("_last"))
    superseded = F.col("_latest") > F.col("merged_at")
    return (merges.join(latest, "from_person_id").join(walks, "from_person_id", "left")
            .join(last_update, "to_person_id", "left")
            .select("from_person_id", "to_person_id", "merged_at", "times_logged",
                    superseded.alias("superseded"),
                    (~superseded & F.coalesce("in_cycle", F.lit(False))).alias("loops"),
                    F.coalesce(F.col("_last") > F.col("merged_at"), F.lit(False)).alias("target_active")))


def run_resolve_person_ids(spark: SparkSession, root: str) -> DataFrame:
    return resolve_person_ids(spark, tables.id_redirects(spark, root))


def run_resolved_person_rows(spark: SparkSession, root: str) -> DataFrame:
    resolved = resolve_person_ids(spark, tables.id_redirects(spark, root))
    return resolved_person_rows(tables.person_updates(spark, root), resolved)


def run_person_merge_audit(spark: SparkSession, root: str) -> DataFrame:
    redirects = tables.id_redirects(spark, root)
    return person_merge_audit(redirects, resolve_person_ids(spark, redirects),
                              tables.person_updates(spark, root))


RESOLVE_PERSON_IDS_SQL = """
WITH RECURSIVE e AS (
  SELECT from_person_id AS id, arg_max(to_person_id, merged_at) AS nxt
  FROM id_redirects GROUP BY from_person_id
), s AS (SELECT id, CASE WHEN nxt = id THEN NULL ELSE nxt END AS nxt FROM e),
walk(start, cur, hops, path) AS (
  SELECT id, id, 0, [id] FROM s
  UNION ALL
  SELECT w.start, s.nxt, w.hops + 1, list_append(w.path, s.nxt)
  FROM walk w JOIN s ON s.id = w.cur
  WHERE s.nxt IS NOT NULL AND NOT list_contains(w.path, s.nxt)
), last AS (
  SELECT * FROM walk QUALIFY ROW_NUMBER() OVER (PARTITION BY start ORDER BY hops DESC) = 1
)
SELECT l.start AS person_id,
       CASE WHEN s.nxt IS NULL THEN l.cur
            ELSE list_min(list_slice(l.path, list_position(l.path, s.nxt), len(l.path))) END
         AS terminal_person_id,
       CASE WHEN s.nxt IS NULL THEN CAST(l.hops AS INTEGER) END AS hops,
       s.nxt IS NOT NULL AS in_cycle
FROM last l LEFT JOIN s ON s.id = l.cur
"""

RESOLVED_PERSON_ROWS_SQL = f"""
WITH r AS ({RESOLVE_PERSON_IDS_SQL}),
ids AS (SELECT person_id, COUNT(*) AS n FROM person_updates GROUP BY person_id)
SELECT COALESCE(r.terminal_person_id, ids.person_id) AS person_id,
       COUNT(*) AS source_ids, SUM(ids.n) AS rows
FROM ids LEFT JOIN r ON r.person_id = ids.person_id
GROUP BY 1
"""

PERSON_MERGE_AUDIT_SQL = f"""
WITH r AS ({RESOLVE_PERSON_IDS_SQL}),
m AS (
  SELECT from_person_id, to_person_id, merged_at, COUNT(*) AS times_logged,
         merged_at < MAX(merged_at) OVER (PARTITION BY from_person_id) AS superseded
  FROM id_redirects GROUP BY from_person_id, to_person_id, merged_at
)
SELECT from_person_id, to_person_id, merged_at, times_logged, superseded,
       NOT superseded AND r.in_cycle AS loops,
       EXISTS (SELECT 1 FROM person_updates u
               WHERE u.person_id = m.to_person_id AND u.updated_at > m.merged_at) AS target_active
FROM m JOIN r ON r.person_id = m.from_person_id
"""
