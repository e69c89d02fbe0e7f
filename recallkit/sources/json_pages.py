"""Raw JSON page bodies: parse with a declared schema, flatten, quarantine.

A page body is one JSON document `{"meta": {...}, "results": [record, ...]}`.
Bodies are parsed where they lie, one row per body, with `from_json`; the
records are flattened with `posexplode`, so the work spreads over the body
rows and no page passes through the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recallkit import presets
from recallkit.sources.tables import stored

CORRUPT = "_corrupt_record"

RECORD_SCHEMA = T.StructType([T.StructField(f, T.StringType(), True) for f in presets.RECORD_FIELDS])

# The part of a page body that is read: its results array, plus a column that
# holds the text of bodies that are not valid JSON.
PAGE_SCHEMA = T.StructType(
    [
        T.StructField("results", T.ArrayType(RECORD_SCHEMA, True), True),
        T.StructField(CORRUPT, T.StringType(), True),
    ]
)

# Keys only: each record read as a map, to see which fields a page carries.
PAGE_KEYS_SCHEMA = T.StructType(
    [
        T.StructField("results", T.ArrayType(T.MapType(T.StringType(), T.StringType(), True), True), True),
        T.StructField(CORRUPT, T.StringType(), True),
    ]
)

_JSON_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT}


def is_json(body: Column) -> Column:
    """Whether the text is one JSON document and nothing else. The parser ignores what follows
    a document, so the text is put inside others: as the only element of an array it must give
    one element, and as a value in an object it must leave the value after it in place."""
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    element = F.from_json(F.concat(F.lit("["), body, F.lit("]")), "array<string>", strict)
    value = F.from_json(F.concat(F.lit('{"body":'), body, F.lit(',"after":1}')), "body string, after int", strict)
    return F.coalesce((F.size(element) == 1) & (value["after"] == 1), F.lit(False))


def parse_body(body: Column, schema: T.StructType = PAGE_SCHEMA) -> Column:
    """(valid, results) of a body: whether it is a JSON document, and its records.
    A valid document without a list of results, such as an error object, has none."""
    results = F.when(is_json(body) & body.rlike(r"^\s*\{"), F.from_json(body, schema, _JSON_OPTIONS)["results"])
    return F.struct(is_json(body).alias("valid"), results.alias("results"))


def is_parseable(parsed: Column) -> Column:
    """Whether the parsed body was a valid JSON document."""
    return parsed["valid"]


def flatten_page_bodies(bodies: DataFrame, body_col: str = "body") -> DataFrame:
    """One row per element of `results` of every parseable body.

    Columns: the 24 record fields as given (absent keys are null, unknown keys
    ignored, no trimming), the body's page_id and batch, and ordinal_results,
    the element's 1-based position in its page."""
    return flatten_parsed_pages(bodies.select("page_id", "batch", parse_body(F.col(body_col)).alias("p")))


def parse_pages(bodies: DataFrame, body_col: str = "body") -> DataFrame:
    """Each body parsed once: page_id, batch, fetched_at, length (of the body
    text) and p, the parsed page. Written out, it lets the records, the
    quarantine and the ledger of a merge share one parse."""
    return bodies.select(
        "page_id",
        "batch",
        "fetched_at",
        F.length(body_col).cast("int").alias("length"),
        parse_body(F.col(body_col)).alias("p"),
    )


def flatten_parsed_pages(parsed: DataFrame) -> DataFrame:
    """As `flatten_page_bodies`, from pages already parsed into column `p`."""
    ok = parsed.where(is_parseable(F.col("p")))
    exploded = ok.select("page_id", "batch", F.posexplode("p.results").alias("pos", "rec"))
    return exploded.select(
        *[F.col("rec")[f].alias(f) for f in presets.RECORD_FIELDS],
        F.col("page_id").cast("bigint").alias("page_id"),
        (F.col("pos") + 1).cast("int").alias("ordinal_results"),
        F.col("batch"),
    )


def unparseable_bodies(bodies: DataFrame, body_col: str = "body") -> DataFrame:
    """Bodies that are not valid JSON, with their length, for quarantine and re-fetch."""
    return unparseable_parsed_pages(parse_pages(bodies, body_col))


def unparseable_parsed_pages(parsed: DataFrame) -> DataFrame:
    """As `unparseable_bodies`, from the output of `parse_pages`."""
    return parsed.where(~is_parseable(F.col("p"))).select("page_id", "batch", "fetched_at", "length")


def page_field_drift(bodies: DataFrame, known: list[str] = presets.RECORD_FIELDS, body_col: str = "body") -> DataFrame:
    """Per parseable page with records: known fields absent from every record
    and unknown keys present in any record; pages without drift are left out."""
    parsed = bodies.select("page_id", parse_body(F.col(body_col), PAGE_KEYS_SCHEMA).alias("p"))
    pages = parsed.where(is_parseable(F.col("p")) & (F.size("p.results") > 0)).select(
        "page_id", F.size("p.results").cast("bigint").alias("records"), F.col("p.results").alias("results")
    )
    # Distinct keys per page: explode (page, key), drop repeats, then gather the
    # short key list of each page.
    keys = (
        pages.select("page_id", F.explode("results").alias("rec"))
        .select("page_id", F.explode(F.map_keys("rec")).alias("key"))
        .distinct()
        .groupBy("page_id")
        .agg(F.collect_set("key").alias("keys"))
    )
    known_arr = F.array(*[F.lit(k) for k in known])
    out = pages.select("page_id", "records").join(keys, "page_id", "left").select(
        "page_id",
        "records",
        F.array_sort(F.array_except(known_arr, F.coalesce("keys", F.array().cast("array<string>")))).alias("absent"),
        F.array_sort(F.array_except(F.coalesce("keys", F.array().cast("array<string>")), known_arr)).alias("unknown"),
    )
    return out.where((F.size("absent") > 0) | (F.size("unknown") > 0))


def read_json_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The page files under `folder`, saved as `batch=<b>/page_id=<p>/<any name>`: one
    row per file with its path as `source`, batch, page_id, fetched_at (when it was
    saved) and body, the whole text."""
    files = spark.read.schema("value string, batch string, page_id bigint").text(folder, wholetext=True)
    return files.select(
        F.col("_metadata.file_path").alias("source"),
        "batch",
        "page_id",
        F.col("_metadata.file_modification_time").alias("fetched_at"),
        F.col("value").alias("body"),
    )


def flatten_page_files(parsed: DataFrame) -> DataFrame:
    """As `flatten_parsed_pages`, from parsed page files with their `source`. If a page
    came in several files, positions go on from one to the next in order of their paths.

    Only the later files of a page have an offset. These few are stored, so that Spark knows
    how small they are and doesn't shuffle the records to join them."""
    earlier = Window.partitionBy("page_id").orderBy("source").rowsBetween(Window.unboundedPreceding, -1)
    sizes = parsed.select("page_id", "source", F.greatest(F.size("p.results"), F.lit(0)).alias("n"))
    offsets = stored(sizes.select("source", F.sum("n").over(earlier).cast("int").alias("offset")).where("offset > 0"))
    placed = parsed.join(offsets, "source", "left").withColumn("offset", F.coalesce("offset", F.lit(0)))
    records = placed.select("page_id", "batch", "offset", F.posexplode("p.results").alias("pos", "rec"))
    return records.select(
        *[F.col("rec")[f].alias(f) for f in presets.RECORD_FIELDS],
        "page_id",
        (F.col("offset") + F.col("pos") + 1).alias("ordinal_results"),
        "batch",
    )
