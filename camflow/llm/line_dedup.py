"""Repeated runs of lines across documents, from a suffix array of line names.

Every line gets a name (a digest). Prefix doubling then names longer runs
from pairs of shorter ones until the names cover ``min_lines`` lines. Sorting
or grouping suffixes by such a name puts suffixes whose longest common prefix
has at least that many lines side by side: one group is one interval of the
suffix array. The first suffix of an interval stays; the lines under all later
ones are deleted. Overlapping deletions join up, so a repeated run of any
length goes as a whole.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from camflow.llm.tables import read_table


Bound = Callable[[Column], Column]


def bound(value: Column, use: Bound) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` reads it."""
    return F.transform(F.array(value), use)[0]


def doubled(names: Column, step: int) -> Column:
    """Names of longer runs: each name joined with the one ``step`` lines further on."""
    return bound(names, lambda n: F.when(
        F.size(n) > step,
        F.transform(F.sequence(F.lit(0), F.size(n) - step - 1), lambda i: F.unhex(F.md5(F.concat(n[i], n[i + step])))),
    ).otherwise(F.array().cast("array<binary>")))


def run_names(lines: Column, min_lines: int) -> Column:
    """Names of all runs of ``min_lines`` consecutive lines, by prefix doubling."""
    names, length = lines["name"], 1
    while length < min_lines:
        step = min(length, min_lines - length)
        names, length = doubled(names, step), length + step
    return names


def suffixes(lines: Column, min_lines: int) -> Column:
    """``name, lines`` of every run that may repeat: single lines with a letter
    or digit, and runs of ``min_lines`` lines that have others among them."""
    runs = F.transform(run_names(lines, min_lines), lambda name, i: F.struct(
        name.alias("name"), F.slice(lines, i + 1, F.lit(min_lines)).alias("lines")))
    # A repeated run of lines with letters or digits goes line by line already.
    marked = F.filter(runs, lambda run: F.exists(run["lines"], lambda x: ~x["worded"]))
    single = F.filter(lines, lambda x: x["worded"])
    return F.concat(
        F.transform(marked, lambda run: F.struct(run["name"].alias("name"), run["lines"]["at"].alias("lines"))),
        F.transform(single, lambda x: F.struct(x["name"].alias("name"), F.array(x["at"]).alias("lines"))),
    )


def repeated_lines(docs: DataFrame, min_lines: int = 2) -> DataFrame:
    """``doc_id, dropped``: zero-based numbers of the lines to delete, for documents that have any.

    A line goes if it also stands earlier: in a document with a smaller id, or
    higher up in the same one. Lines without letters or digits, such as closing
    brackets and rules, go only within a run of ``min_lines`` lines that begins
    earlier too. Blank lines neither count nor go.
    """
    solid = F.filter(
        F.transform(F.split("text", "\n"), lambda line, i: F.struct(i.alias("at"), line.alias("line"))),
        lambda x: F.trim(x["line"]) != "",
    )
    named = F.transform(solid, lambda x: F.struct(
        x["at"].alias("at"), F.unhex(F.md5(x["line"])).alias("name"), x["line"].rlike(r"[\p{L}\p{N}]").alias("worded")))
    runs = (
        docs.where("doc_id is not null and text is not null")
        .select("doc_id", F.explode(bound(named, lambda x: suffixes(x, min_lines))).alias("run"))
        .select("doc_id", "run.name", "run.lines")
    )
    place = F.struct("doc_id", "lines")
    intervals = (
        runs.groupBy("name").agg(F.count("*").alias("copies"), F.min(place).alias("first"))
        .where("copies > 1").drop("copies")
    )
    later = runs.join(intervals, "name").where(place > F.col("first"))
    return later.groupBy("doc_id").agg(F.array_distinct(F.flatten(F.collect_set("lines"))).alias("dropped"))


def drop_repeated_lines(docs: DataFrame, min_lines: int = 2) -> DataFrame:
    """Documents with later copies of repeated line runs deleted.

    Returns every input row and column; ``text`` lacks the deleted lines, and
    ``lines_removed`` counts them. A document whose every line is a later
    copy keeps its row with an empty text. Rows with a null id or text come
    back unchanged with a count of 0. Rows that share an id are read as one
    document.
    """
    dropped = repeated_lines(docs.select("doc_id", "text"), min_lines).select(
        F.col("doc_id").alias("_id"), F.col("dropped").alias("_dropped"))
    kept = bound(F.split("text", "\n"), lambda lines: F.array_join(F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "_dropped"), lambda i: F.get(lines, i)), "\n"))
    columns = [c for c in docs.columns if c != "lines_removed"]
    return docs.select(columns).join(dropped, F.col("doc_id") == F.col("_id"), "left").select(
        *[F.when(F.col("_dropped").isNull(), F.col("text")).otherwise(kept).alias("text") if c == "text" else F.col(c)
          for c in columns],
        F.when(F.col("_dropped").isNull(), 0).otherwise(F.size("_dropped")).alias("lines_removed"),
    )


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The whole ``documents`` table without later copies of repeated lines."""
    return drop_repeated_lines(read_table(spark, folder, "documents"))


# One row per document: the text without lines that have a letter or digit and
# repeat an earlier line, or lie in two consecutive lines that repeat.
DOCUMENTS_WITHOUT_REPEATED_LINES_SQL = r"""
with split as (
  select doc_id, string_split(text, chr(10)) as lines from documents where text is not null
), every_line as (
  select doc_id, unnest(lines) as line, generate_subscripts(lines, 1) as pos from split
), solid as (
  select *, lead(line) over w as next_line, lead(pos) over w as next_pos
  from every_line where trim(line) <> '' window w as (partition by doc_id order by pos)
), again as (
  select doc_id, pos, next_pos, next_line is not null and row_number() over (partition by line, next_line order by doc_id, pos) > 1 as pair,
         regexp_matches(line, '[\p{L}\p{N}]') and row_number() over (partition by line order by doc_id, pos) > 1 as single
  from solid
), gone as (
  select doc_id, pos from again where pair or single union select doc_id, next_pos from again where pair
)
select d.doc_id, coalesce(kept.text, case when d.text is null then null else '' end) as text, coalesce(n.n, 0) as lines_removed
from documents d
left join (select doc_id, string_agg(line, chr(10) order by pos) as text
           from every_line anti join gone using (doc_id, pos) group by doc_id) kept using (doc_id)
left join (select doc_id, count(*) as n from gone group by doc_id) n using (doc_id)
"""
