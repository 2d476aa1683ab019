"""Prepare text-to-SQL examples: table-count filter, dialect variants, splits, schema text,
prompts and token-id encoding. Everything is a native Spark expression or a join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_insights.functions import uniform_hash
from spark_insights.operators import sampling, stats
from spark_insights.operators.relational import sequential_ids
from spark_insights.session import scratch_path
from spark_insights.sources.tables import read_table

SEED = 42
TABLE_MARKER = "CREATE TABLE"
MIN_TABLES, MAX_TABLES = 4, 9
DIALECTS = ["SQLite", "MySQL", "PostgreSQL"]
DIALECT_PHRASE = "Using valid SQLite"
TEST_SHARE = 0.1
# Substrings of a lower-cased column type, checked in order, and the simplified type they give.
NUMBER_TYPE_MARKS = ["int", "real", "floa", "doub", "num", "dec"]
TEXT_TYPE_MARKS = ["text", "char", "clob"]
PAD_ID, EOS_ID, IGNORE_LABEL = 0, 1, -100
MAX_LEN = 1024


def count_occurrences(text: Column, pattern: str) -> Column:
    """Non-overlapping, case-sensitive occurrences of a literal string."""
    return ((F.length(text) - F.length(F.replace(text, F.lit(pattern), F.lit("")))) / len(pattern)).cast("int")


def with_table_count(examples: DataFrame) -> DataFrame:
    return examples.withColumn("n_tables", count_occurrences(F.col("instruction"), TABLE_MARKER))


def table_count_filter(examples: DataFrame, low: int = MIN_TABLES, high: int = MAX_TABLES) -> DataFrame:
    """Examples declaring ``low``..``high`` tables, with the count and share of removed rows."""
    counted = with_table_count(examples)
    total = counted.select(F.count(F.lit(1))).scalar()
    kept = counted.where(F.col("n_tables").between(low, high))
    n_kept = kept.select(F.count(F.lit(1))).scalar()
    return kept.select("example_id", "n_tables", (total - n_kept).alias("n_removed"),
                       (F.lit(100.0) * (total - n_kept) / total).alias("pct_removed"))


def dialect_choice(key: str, seed: int = SEED) -> Column:
    """A seeded, repeatable pick among the dialects per key, each about a third."""
    idx = F.pmod(uniform_hash(seed, key), F.lit(len(DIALECTS)))
    return F.element_at(F.array(*[F.lit(d) for d in DIALECTS]), (idx + 1).cast("int"))


def augment_dialect(examples: DataFrame, seed: int = SEED) -> DataFrame:
    """Replace every exact 'Using valid SQLite' with the example's chosen dialect."""
    d = examples.withColumn("dialect", dialect_choice("example_id", seed))
    return d.withColumn("instruction", F.replace(
        F.col("instruction"), F.lit(DIALECT_PHRASE), F.concat(F.lit("Using valid "), F.col("dialect"))))


def training_examples(examples: DataFrame, seed: int = SEED, out: str | None = None) -> DataFrame:
    """Filtered, dialect-augmented examples with a seeded train/test split."""
    kept = with_table_count(examples).where(F.col("n_tables").between(MIN_TABLES, MAX_TABLES))
    aug = augment_dialect(kept, seed)
    split = sampling.split(aug, "example_id", seed, TEST_SHARE)
    result = split.select("example_id", "split", "instruction", "output", "n_tables")
    if out:
        report = table_count_filter(examples).select("n_removed", "pct_removed").limit(1)
        report.write.parquet(f"{out}/filter_report")
        result.write.partitionBy("split").parquet(f"{out}/examples")
    return result


def length_profile(examples: DataFrame) -> DataFrame:
    """Character-length statistics of instruction and output, before and after the filter."""
    counted = with_table_count(examples)
    kept = F.col("n_tables").between(MIN_TABLES, MAX_TABLES)
    long = counted.select(F.explode(F.array(
        F.struct(F.lit("all").alias("stage"), F.lit("instruction").alias("column"),
                 F.length("instruction").cast("double").alias("value")),
        F.struct(F.lit("all").alias("stage"), F.lit("output").alias("column"),
                 F.length("output").cast("double").alias("value")),
        F.struct(F.when(kept, F.lit("kept")).alias("stage"), F.lit("instruction").alias("column"),
                 F.length("instruction").cast("double").alias("value")),
        F.struct(F.when(kept, F.lit("kept")).alias("stage"), F.lit("output").alias("column"),
                 F.length("output").cast("double").alias("value")),
    )).alias("r")).select("r.*").where(F.col("stage").isNotNull()) \
        .withColumn("measure", F.concat_ws("|", "stage", "column"))
    base = long.groupBy("measure", "stage", "column").agg(
        F.count("value").alias("n"), F.min("value").cast("bigint").alias("min"), F.avg("value").alias("mean"),
        F.max("value").cast("bigint").alias("max"))
    q = stats.exact_quantiles(long, ["measure"], [0.5, 0.95], names=["median", "p95"])
    return base.join(q, "measure").select("stage", "column", "n", "min", "mean", "median", "p95", "max")


def simplified_type(col_type: Column) -> Column:
    t = F.lower(F.coalesce(col_type, F.lit("")))
    is_num = F.lit(False)
    for m in NUMBER_TYPE_MARKS:
        is_num = is_num | F.contains(t, F.lit(m))
    is_text = F.lit(False)
    for m in TEXT_TYPE_MARKS:
        is_text = is_text | F.contains(t, F.lit(m))
    return F.when(is_num, "number").when(is_text, "text").otherwise("others")


def render_schemas(columns: DataFrame) -> DataFrame:
    """Simplified ``CREATE TABLE`` text per (database, table), skipping internal ``sqlite_`` tables."""
    cols = columns.dropDuplicates(["db_name", "table_name", "position"]) \
        .where(~F.col("table_name").startswith("sqlite_"))
    per = cols.groupBy("db_name", "table_name").agg(
        F.sort_array(F.collect_list(F.struct("position", F.concat_ws(" ", "col_name", simplified_type(F.col("col_type")))
                                             .alias("text")))).alias("cols"),
        F.sort_array(F.collect_list(F.when(F.col("pk") > 0, F.struct("pk", "col_name")))).alias("pks"))
    col_text = F.array_join(F.transform("cols", lambda c: c["text"]), ", ")
    pk_text = F.when(F.size("pks") > 0, F.concat(F.lit(", PRIMARY KEY ("),
                                                 F.array_join(F.transform("pks", lambda p: p["col_name"]), ", "),
                                                 F.lit(")"))).otherwise(F.lit(""))
    return per.select("db_name", "table_name",
                      F.concat(F.lit("CREATE TABLE "), F.col("table_name"), F.lit(" ("), col_text, pk_text,
                               F.lit(")")).alias("ddl"))


def question_of(instruction: Column) -> Column:
    """The question line ('-- ...') that follows the dialect line of an instruction."""
    return F.regexp_extract(instruction, r"(?s)provided above\.\s*\n\s*--\s*([^\n]*)", 1)


def build_prompts(questions: DataFrame, schemas: DataFrame, dialect: str = "SQLite") -> DataFrame:
    """One prompt per question: its database's schema text, the dialect line, the question
    as a comment, then ``SELECT``."""
    schema_text = schemas.groupBy("db_name").agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("table_name", "ddl"))),
                                 lambda t: t["ddl"]), "\n\n").alias("schema"))
    joined = questions.join(schema_text, "db_name", "left")
    prompt = F.concat(F.coalesce("schema", F.lit("")), F.lit("\n\n-- Using valid " + dialect +
                                                             ", answer the following questions for the tables "
                                                             "provided above.\n\n-- "),
                      F.col("question"), F.lit("\n\nSELECT"))
    return joined.select("example_id", "db_name", "question", prompt.alias("prompt"))


def whitespace_tokens(text: Column) -> Column:
    return F.filter(F.split(F.coalesce(text, F.lit("")), r"\s+"), lambda t: t != "")


def build_vocabulary(examples: DataFrame) -> DataFrame:
    """Token ids for every distinct whitespace token of instructions and outputs, from 2
    (0 pads, 1 ends a sequence), numbered in token order without a single-task window."""
    toks = examples.select(F.explode(F.concat(whitespace_tokens(F.col("instruction")),
                                              whitespace_tokens(F.col("output")))).alias("token")).distinct()
    return sequential_ids(toks, [F.col("token")], EOS_ID, "token_id")


def _ids(examples: DataFrame, vocab: DataFrame, col: str) -> DataFrame:
    exploded = examples.select("example_id", F.posexplode(whitespace_tokens(F.col(col))).alias("pos", "token"))
    ids = exploded.join(vocab, "token", "left")
    return ids.groupBy("example_id").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("pos", "token_id"))), lambda x: x["token_id"])
        .alias(f"{col}_ids"))


def encode_examples(examples: DataFrame, vocab: DataFrame, max_len: int = MAX_LEN,
                    mask_padding: bool = False) -> DataFrame:
    """Ids of instruction + output + end mark, cut or zero-padded to ``max_len``; labels copy
    them with the instruction part set to -100 (and padding too with ``mask_padding``)."""
    ins = _ids(examples, vocab, "instruction")
    outs = _ids(examples, vocab, "output")
    base = examples.select("example_id").join(ins, "example_id", "left").join(outs, "example_id", "left")
    empty = F.array().cast("array<bigint>")
    ins_ids = F.coalesce("instruction_ids", empty)
    out_ids = F.coalesce("output_ids", empty)
    seq = F.concat(ins_ids, out_ids, F.array(F.lit(EOS_ID).cast("bigint")))
    lab = F.concat(F.array_repeat(F.lit(IGNORE_LABEL).cast("bigint"), F.size(ins_ids)), out_ids,
                   F.array(F.lit(EOS_ID).cast("bigint")))

    def fit(a: Column, pad: int) -> Column:
        cut = F.slice(a, 1, max_len)
        return F.concat(cut, F.array_repeat(F.lit(pad).cast("bigint"), F.greatest(F.lit(max_len) - F.size(cut),
                                                                                   F.lit(0))))

    return base.select("example_id", fit(seq, PAD_ID).alias("input_ids"),
                       fit(lab, IGNORE_LABEL if mask_padding else PAD_ID).alias("labels"),
                       F.least(F.size(seq), F.lit(max_len)).alias("n_tokens"))


# Jobs ----------------------------------------------------------------------------------

def _examples(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "sql_examples")


def sql_table_count_filter_job(spark: SparkSession, root: str) -> DataFrame:
    return table_count_filter(_examples(spark, root))


def sql_instruction_lengths_job(spark: SparkSession, root: str) -> DataFrame:
    return length_profile(_examples(spark, root))


def sql_dialect_augment_job(spark: SparkSession, root: str) -> DataFrame:
    return augment_dialect(_examples(spark, root)).select("example_id", "dialect", "instruction")


def sql_training_examples_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return training_examples(_examples(spark, root), out=out or scratch_path(spark, "sql-training"))


def render_schemas_job(spark: SparkSession, root: str) -> DataFrame:
    return render_schemas(read_table(spark, root, "schema_columns"))


def encode_examples_job(spark: SparkSession, root: str) -> DataFrame:
    ex = _examples(spark, root)
    return encode_examples(ex, build_vocabulary(ex))
