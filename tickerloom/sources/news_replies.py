"""Parse and validate JSON responses from the news API.

Article fields are declared as variants and type-checked after parsing. A string schema could not
distinguish a missing field from an explicit null, or a number from a string.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.dates import parse_timestamp_ntz

ARTICLE_SCHEMA = (
    "title: variant, publishedAt: variant, source: struct<name: variant>, url: variant"
)

STATUS_OK = "ok"
STATUS_EMPTY = "empty"
RESPONSE_LEVEL_POSITION = -1


def _with_parsed_response(responses: DataFrame) -> DataFrame:
    """Parse the body into ``reply``, which is null unless the body is exactly one JSON object.

    The parser ignores trailing content after the first value. To detect it, the body is wrapped in
    an array followed by its checksum, which is the second element only if nothing trails the body.

    JSON allows duplicate keys, with the last value taking precedence. Spark supports this only
    through a session config that is read at execution time, so the config is left enabled.
    """
    responses.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    checksum = F.xxhash64("body")
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), "body", F.lit(","), checksum, F.lit("]"))
    )
    is_single_value = F.try_variant_get("pair", "$[1]", "bigint") == checksum
    is_object = F.col("body").rlike(r"\A\s*\{")
    parsed_body = F.when(
        is_single_value & is_object, F.try_variant_get("pair", "$[0]", "variant")
    )
    return responses.withColumn("pair", wrapped).withColumn("reply", parsed_body)


def _string_or_null(variant: Column) -> Column:
    """Return the variant's value if it is a JSON string, otherwise null."""
    return F.when(F.schema_of_variant(variant) == "STRING", variant.try_cast("string"))


def parse_responses(responses: DataFrame) -> DataFrame:
    """Deduplicate responses and explode them into one row per article, with a ``status``.

    An article's status is ok, or the first failed check: bad_title, bad_time, bad_source, bad_url.
    A response without articles produces one row at position -1 with status no_reply, bad_json,
    no_articles, or empty if the array is present but has no elements.
    """
    articles = F.try_variant_get(
        "reply", "$.articles", f"array<struct<{ARTICLE_SCHEMA}>>"
    )
    response_status = (
        F.when(F.col("body").isNull(), "no_reply")
        .when(F.col("reply").isNull(), "bad_json")
        .when(F.col("articles").isNull(), "no_articles")
        .when(F.size("articles") == 0, STATUS_EMPTY)
    )
    exploded_df = (
        responses.select("response_id", "ticker", "body")
        .distinct()
        .transform(_with_parsed_response)
        .withColumn("articles", articles)
        .select(
            "response_id", "ticker", "articles", response_status.alias("reply_status")
        )
        .select("*", F.posexplode_outer("articles").alias("position", "article"))
    )

    source = F.col("article.source.name")
    url = F.col("article.url")
    article_cols = {
        "title": _string_or_null(F.col("article.title")),
        "published": parse_timestamp_ntz(_string_or_null(F.col("article.publishedAt"))),
        "source": _string_or_null(source),
        "url": _string_or_null(url),
    }
    article_status = (
        F.when(F.col("title").isNull(), "bad_title")
        .when(F.col("published").isNull(), "bad_time")
        .when(F.col("source").isNull() & ~F.is_variant_null(source), "bad_source")
        .when(F.col("url").isNull() & ~F.is_variant_null(url), "bad_url")
        .otherwise(STATUS_OK)
    )
    return exploded_df.withColumns(article_cols).select(
        "response_id",
        F.coalesce("position", F.lit(RESPONSE_LEVEL_POSITION)).alias("position"),
        "ticker",
        "published",
        "title",
        "source",
        "url",
        F.coalesce("reply_status", article_status).alias("status"),
    )


def filter_valid_articles(parsed_df: DataFrame) -> DataFrame:
    """Return the valid articles from parsed responses."""
    return parsed_df.where(F.col("status") == STATUS_OK).drop("status")


def rejected_articles(parsed_df: DataFrame) -> DataFrame:
    """Return failed responses and malformed articles, each with a rejection ``reason``."""
    rejected_df = parsed_df.where(~F.col("status").isin(STATUS_OK, STATUS_EMPTY))
    return rejected_df.select(
        "response_id", "position", "ticker", F.col("status").alias("reason")
    )
