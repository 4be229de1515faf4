"""Parse mmCIF documents into per-tag value lists, validate them and emit cells.

Each archive file is parsed inside its own row with built-in regex and array functions, so parsing
is a map-only stage: no shuffle, no Python, and a file's statements never leave the task that read
it. Statements that declare no configured tag (such as the large atom-coordinate loop) are dropped
before their values are tokenised.

A file is broken, and must not be loaded, when the configured tags of some table that it carries
have different value counts (`ragged_loop`), or when it holds more than one `data_` block
(`several_data_blocks`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cifload.functions import lexer
from cifload.functions.values import content_hash
from cifload.spec import Spec

RAGGED = "ragged_loop"
SEVERAL_BLOCKS = "several_data_blocks"


def _index_range(n: Column) -> Column:
    """[0, 1, ..., n-1]; empty for n <= 0 or NULL."""
    return F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))


def _tag_columns(stmt: Column) -> Column:
    """array<struct<tag, values>> of one tokenised statement: value k goes to tag k mod n."""
    n = F.size(stmt["tags"])
    start = F.when(stmt["loop"], n + 1).otherwise(F.lit(1))  # 0-based index of the first value
    nv = F.greatest(F.size(stmt["toks"]) - start, F.lit(0))

    def column(j: Column) -> Column:
        count = F.when(nv > j, F.floor((nv - j + n - 1) / n)).otherwise(F.lit(0)).cast("int")
        values = F.transform(_index_range(count), lambda r: F.get(stmt["toks"], start + r * n + j))
        return F.struct(F.get(stmt["tags"], j).alias("tag"), values.alias("values"))

    return F.transform(_index_range(n), column)


def let(value: Column, body) -> Column:
    """Evaluate `value` once and pass it to `body` as a lambda variable (a `let` binding).

    The parser is one expression built from such bindings: if the optimizer copies it (into a
    pushed-down filter, say), each copy still evaluates every step once.
    """
    return F.get(F.transform(F.array(value), body), 0)


def parse_files(files: DataFrame, spec: Spec) -> DataFrame:
    """files (experiment_id, path, content) -> one row per file with its parsed configured tags.

    Adds: hash_sum; n_blocks and block_name (first `data_` header); values, a map from each
    configured tag present to its values in file order (quotes removed, sentinels kept; if a tag is
    declared twice the last declaration wins); table_counts, per spec table the number of its tags
    present and their smallest and largest value counts; problem and problem_table.
    Filter on these columns after persisting or writing the result, so the parse runs once.
    """
    spec_tags = F.array(*[F.lit(t) for t in spec.tags])
    text = lexer.normalise_line_ends(F.col("content"))
    stmts = F.transform(lexer.statements(text),
                        lambda s: F.struct(s.alias("stmt"), lexer.statement_tags(s).alias("tags")))

    def tokenised(st: Column) -> Column:
        wanted = F.filter(st, lambda x: F.arrays_overlap(x["tags"], spec_tags))
        return F.transform(wanted, lambda x: F.struct(x["tags"].alias("tags"), lexer.is_loop(x["stmt"]).alias("loop"),
                                                      lexer.values(x["stmt"]).alias("toks")))

    def last_declared(cols: Column) -> Column:
        return F.map_from_entries(F.filter(
            cols, lambda e, i: F.array_contains(spec_tags, e["tag"])
            & ~F.exists(F.slice(cols, i + 2, F.greatest(F.size(cols) - i - 1, F.lit(0))),
                        lambda e2: e2["tag"] == e["tag"])))

    def counts_of(values: Column) -> Column:
        fields = []
        for table in spec.tables:
            sizes = F.filter(F.array(*[F.size(F.try_element_at(values, F.lit(t))) for t in table.tags]),
                             lambda x: x.isNotNull())
            fields.append(F.struct(F.size(sizes).alias("tags_present"),
                                   F.coalesce(F.array_min(sizes), F.lit(0)).alias("min_values"),
                                   F.coalesce(F.array_max(sizes), F.lit(0)).alias("max_values")).alias(table.name))
        return F.struct(*fields)

    def result(st: Column, values: Column, counts: Column) -> Column:
        blocks = F.filter(st, lambda x: lexer.is_block_header(x["stmt"]))
        names = sorted(spec.table_names)
        ragged = [F.when(counts[n]["min_values"] != counts[n]["max_values"], F.lit(n)) for n in names]
        first_ragged = F.coalesce(*ragged) if ragged else F.lit(None).cast("string")
        n_blocks = F.size(blocks)
        return F.struct(
            n_blocks.alias("n_blocks"),
            F.substring(F.get(blocks, 0)["stmt"], 6, 1 << 30).alias("block_name"),
            values.alias("values"),
            F.create_map(*[x for n in spec.table_names for x in (F.lit(n), counts[n])]).alias("table_counts"),
            first_ragged.alias("problem_table"),
            F.when(first_ragged.isNotNull(), F.lit(RAGGED)).when(n_blocks > 1, F.lit(SEVERAL_BLOCKS)).alias("problem"))

    parsed = let(stmts, lambda st: let(F.flatten(F.transform(tokenised(st), _tag_columns)), lambda cols: let(
        last_declared(cols), lambda values: let(counts_of(values), lambda counts: result(st, values, counts)))))
    out = files.select(*files.columns, content_hash(F.col("content")).alias("hash_sum"), parsed.alias("_p"))
    return out.select(*files.columns, "hash_sum", "_p.*")


def table_rows(parsed: DataFrame, spec: Spec, table_name: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Rows of one bronze table from parsed, valid files, all values still text.

    Row i of a file takes the i-th value of each of the table's tags present; absent tags give
    NULL; a file with none of the tags gives no rows. Output: experiment_id, row_idx, then one
    string column per spec column, plus any `keep` columns.
    """
    table = spec.table(table_name)
    names = [f"_{k}" for k in range(len(table.columns))]
    # Each tag's values are looked up once a file, not once a row.
    arrays = [F.coalesce(F.try_element_at("values", F.lit(c.tag)), F.array().cast("array<string>")).alias(n)
              for c, n in zip(table.columns, names)]
    rows = parsed.select("experiment_id", *keep, *arrays).select("experiment_id", *keep, F.posexplode(F.arrays_zip(*names)).alias("row_idx", "_row"))
    return rows.select("experiment_id", *keep, "row_idx", *[F.col("_row")[n].alias(c.name) for c, n in zip(table.columns, names)])


def cells(parsed: DataFrame) -> DataFrame:
    """(experiment_id, tag, row_idx, value) for every value of every configured tag."""
    per_tag = parsed.select("experiment_id", F.explode("values").alias("tag", "vals"))
    return per_tag.select("experiment_id", "tag", F.posexplode("vals").alias("row_idx", "value"))


def all_tag_counts(files: DataFrame) -> DataFrame:
    """(experiment_id, path, tag, n_values) for every tag of every statement, configured or not.

    Values are counted without materialising them, so very large loops stay cheap. Files with
    several blocks are counted as one document.
    """
    text = lexer.normalise_line_ends(F.col("content"))
    st = files.select("experiment_id", "path", F.explode(lexer.statements(text)).alias("stmt"))
    st = st.where(lexer.is_loop(F.col("stmt")) | lexer.is_pair(F.col("stmt")))
    st = st.select("experiment_id", "path", lexer.is_loop(F.col("stmt")).alias("loop"),
                   lexer.statement_tags(F.col("stmt")).alias("tags"), lexer.token_count(F.col("stmt")).alias("ntok"))
    n = F.size("tags")
    nv = F.greatest(F.col("ntok") - F.when(F.col("loop"), n + 1).otherwise(F.lit(1)), F.lit(0))
    st = st.select("experiment_id", "path", n.alias("n"), nv.alias("nv"), F.posexplode("tags").alias("j", "tag"))
    count = F.when(F.col("nv") > F.col("j"),
                   F.floor((F.col("nv") - F.col("j") + F.col("n") - 1) / F.col("n"))).otherwise(F.lit(0))
    return st.select("experiment_id", "path", "tag", count.cast("long").alias("n_values"))
