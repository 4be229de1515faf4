"""Tables whose loops are too large for one task, such as the coordinates of every atom of an entry.

A loop's text is cut into pieces of whole lines where its file is read, and the pieces are dealt out, so that several
tasks tokenise one file. How many values come before a piece tells which rows its values belong to. A row that
lies within a piece is complete at once; only rows cut by a border, or dealt out by several statements,
are put together from their parts.

The rules are those of `parse.parse_files`: of a tag declared twice the last declaration counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cifload.functions import lexer
from cifload.functions.values import typed
from cifload.operators.parse import RAGGED, let
from cifload.spec import TableSpec

_KEY = ["path", "statement"]


def _piece_pattern(lines: int) -> str:
    """Up to so many lines; a text field counts as one, so none is ever cut."""
    return r"(?m)(?:(?:^;(?s:.*?)\n;)?[^\n]*+(?:\n|\z)){1," + str(lines) + "}+"


def pieces(files: DataFrame, table: TableSpec, lines: int = 4000) -> DataFrame:
    """The values of all statements (path, content) that declare a tag of the table, in pieces: path, statement, `width`
    (its number of tags), `slots` (where each column's value lies among them, or null), piece, text and n_values."""
    def slots(all_tags: Column, tags: Column, i: Column) -> Column:
        """A column's slot, if no later statement declares its tag."""
        later = F.flatten(F.slice(all_tags, i + 2, F.greatest(F.size(all_tags) - i - 1, F.lit(0))))
        place = [F.size(tags) - F.array_position(F.reverse(tags), c.tag).cast("int") for c in table.columns]
        return F.array(*[F.when(F.array_contains(tags, c.tag) & ~F.array_contains(later, c.tag), p) for c, p in zip(table.columns, place)])

    wanted = F.array(*[F.lit(t) for t in table.tags])
    statements = F.transform(lexer.statements(lexer.normalise_line_ends(F.col("content"))),
                             lambda s: F.struct(s.alias("statement"), lexer.statement_tags(s).alias("tags")))
    declaring = F.filter(statements, lambda s: F.arrays_overlap(s["tags"], wanted))
    values = let(declaring, lambda found: F.transform(found, lambda s, i: F.struct(
        i.alias("statement"), F.size(s["tags"]).alias("width"), slots(found["tags"], s["tags"], i).alias("slots"),
        F.regexp_extract_all(F.regexp_replace(s["statement"], lexer.LOOP_HEADER + r"|^_\S++", ""), F.lit(_piece_pattern(lines)), 0).alias("texts"))))
    cut = files.select("path", F.inline(values)).select("path", "statement", "width", "slots", F.posexplode("texts").alias("piece", "text"))
    # A number of tasks of its own: adaptive execution would join them again, by the size of compressed text.
    tasks = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = cut.where("text != ''").repartition(tasks, "path", "statement", "piece")
    return dealt.withColumn("n_values", lexer.token_count(F.col("text")).cast("long"))


def value_counts(cut: DataFrame) -> DataFrame:
    """Per path how many of the table's tags it has, and their smallest and largest number of values."""
    totals = cut.groupBy(*_KEY).agg(F.max("width").alias("width"), F.max("slots").alias("slots"), F.sum("n_values").alias("n"))
    slots = totals.select("path", "width", "n", F.explode("slots").alias("slot")).where("slot is not null")
    count = F.greatest(F.lit(0), F.floor((F.col("n") - F.col("slot") + F.col("width") - 1) / F.col("width"))).cast("int")
    return slots.groupBy("path").agg(F.count(F.lit(1)).cast("int").alias("tags_present"), F.min(count).alias("min_values"), F.max(count).alias("max_values"))


def with_counts(parsed: DataFrame, cut: DataFrame, table: TableSpec) -> DataFrame:
    """Add the table's counts to parsed files, and the problem if its values do not fill whole rows."""
    fields = ["tags_present", "min_values", "max_values"]
    joined = parsed.join(value_counts(cut), "path", "left")
    ragged = F.coalesce(F.col("min_values") != F.col("max_values"), F.lit(False))
    counts = F.create_map(F.lit(table.name), F.struct(*[F.coalesce(f, F.lit(0)).alias(f) for f in fields]))
    first = F.least(F.when(F.col("problem") == RAGGED, F.col("problem_table")), F.when(ragged, F.lit(table.name)))
    return joined.withColumns({"table_counts": F.map_concat("table_counts", counts), "problem_table": first,
                               "problem": F.when(ragged, F.lit(RAGGED)).otherwise(F.col("problem"))}).drop(*fields)


def keyed_rows(cut: DataFrame, entries: DataFrame, table: TableSpec, high_water_mark: int = 0) -> DataFrame:
    """The table's rows with their seq_id, for entries (path, experiment_id, offset: rows of earlier entries)."""
    before = Window.partitionBy(*_KEY).orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    places = cut.select(*_KEY, "piece", "n_values", F.coalesce(F.sum("n_values").over(before), F.lit(0)).alias("first"))
    several = cut.groupBy("path").agg((F.max("statement") > 0).alias("several"))
    placed = cut.drop("n_values").join(places, [*_KEY, "piece"]).join(several, "path").join(entries, "path").where("n_values > 0")
    width, end = F.col("width"), F.col("first") + F.col("n_values")
    names = [c.name for c in table.columns]

    def rows(some: DataFrame, first: Column, last: Column) -> DataFrame:
        """Rows `first` to `last` of each piece's statement, with those of their values that lie in the piece."""
        numbers = F.when(first <= last, F.sequence(first, last)).otherwise(F.array().cast("array<bigint>"))
        dealt = some.select("experiment_id", "offset", "slots", "width", "first", lexer.values(F.col("text")).alias("tokens"), numbers.alias("numbers"))
        start = F.greatest(F.lit(0), F.col("first") - F.col("i") * width)  # the slot of the first value held here
        held = F.transform("numbers", lambda i: F.struct(i.alias("i"), F.slice(
            "tokens", F.greatest(F.lit(0), i * width - F.col("first")).cast("int") + 1, width).alias("values")))
        values = [F.get("values", (F.get("slots", F.lit(k)) - start).cast("int")).alias(n) for k, n in enumerate(names)]
        return (dealt.select("experiment_id", "offset", "slots", "width", "first", F.inline(held))
                .select("experiment_id", "offset", F.col("i").alias("row_idx"), *values))

    begun, done = F.ceil(F.col("first") / width), F.floor(end / width) - 1  # the complete rows of a piece
    whole = rows(placed.where("not several"), begun, done)
    # Few pieces end within a row, so few are tokenised again for the rows that they share with others.
    shared = placed.where(F.col("several") | (F.col("first") % width != 0) | (end % width != 0))
    firsts, lasts = F.floor(F.col("first") / width), F.floor((end - 1) / width)
    edges = shared.withColumn("edges", F.when(F.col("several"), F.array(F.struct(firsts.alias("a"), lasts.alias("b")))).otherwise(F.array(
        F.struct(firsts.alias("a"), F.least(begun - 1, lasts).alias("b")),
        F.struct(F.greatest(done + 1, begun).alias("a"), lasts.alias("b")))))
    edges = edges.withColumn("edge", F.explode("edges")).where("edge.a <= edge.b")
    parts = (rows(edges, F.col("edge.a"), F.col("edge.b")).groupBy("experiment_id", "offset", "row_idx")
             .agg(*[F.max(F.col(f"`{n}`")).alias(n) for n in names]))
    seq_id = (F.lit(high_water_mark) + F.col("offset") + F.col("row_idx") + 1).cast("long")
    return whole.unionByName(parts).select(
        seq_id.alias("seq_id"), "experiment_id", *[typed(F.col(f"`{c.name}`"), c.type_name).alias(c.name) for c in table.columns])
