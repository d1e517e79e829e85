"""The open-data catalogue: logged dataset-description responses turned into resources,
landing file names, download plans and bookkeeping of what has landed.

Responses are parsed once with the Variant JSON type, so an unreadable body is told apart
from a readable one that reports failure, and every resource field is read leniently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transit_lake.config import SERVICE_YEAR
from transit_lake.sources.landing import is_csv_name

RESOURCE_FIELDS = [
    ("resource_id", "$.id", "string"),
    ("name", "$.name", "string"),
    ("format", "$.format", "string"),
    ("url", "$.url", "string"),
    ("created", "$.created", "string"),
    ("size", "$.size", "bigint"),
]


def parse_whole(body: Column) -> Column:
    """The JSON value of a text that is one value and nothing more, else NULL.

    The parser ignores text after the first value, so the text is read as an element of an
    array and as a member of an object: nothing that can follow a value fits both.
    """
    as_element = F.try_parse_json(F.concat(F.lit("["), body, F.lit("]")))
    as_member = F.try_parse_json(F.concat(F.lit('{"b":'), body, F.lit("}")))
    return F.when(as_element.isNotNull(), F.try_variant_get(as_member, "$.b", "variant"))


def _responses(responses: DataFrame) -> DataFrame:
    """Responses once per response_id (a response logged twice is one response), parsed."""
    return responses.dropDuplicates(["response_id"]).withColumn("_json", parse_whole(F.col("body")))


def _succeeded(json: Column) -> Column:
    """True only when ``success`` is the JSON value true."""
    return F.coalesce(F.to_json(F.try_variant_get(json, "$.success", "variant")) == "true", F.lit(False))


def good_responses(responses: DataFrame) -> DataFrame:
    """Readable responses whose ``success`` is true."""
    parsed = _responses(responses)
    return parsed.where(F.col("_json").isNotNull() & _succeeded(F.col("_json")))


def flatten_catalog(responses: DataFrame) -> DataFrame:
    """One row per listed resource of every good response, in array order.

    Bad responses give no row; :func:`catalog_failed_responses` reports them with a reason.
    """
    return _listed(good_responses(responses))


def _listed(good: DataFrame) -> DataFrame:
    listed = good.select(
        "response_id",
        "requested_at",
        "dataset",
        F.posexplode(F.try_variant_get("_json", "$.result.resources", "array<variant>")).alias(
            "position", "_res"
        ),
    )
    return listed.select(
        "response_id",
        "requested_at",
        "dataset",
        F.col("position").cast("int").alias("position"),
        *[F.try_variant_get("_res", path, kind).alias(name) for name, path, kind in RESOURCE_FIELDS],
    )


def _failure() -> Column:
    """Why a parsed response is bad; NULL for a good one."""
    return (
        F.when(F.col("body").isNull(), F.lit("null_body"))
        .when(F.col("_json").isNull(), F.lit("unparsable"))
        .when(~_succeeded(F.col("_json")), F.lit("unsuccessful"))
    )


def catalog_failed_responses(responses: DataFrame) -> DataFrame:
    """Responses that are missing, unreadable or marked unsuccessful, with the reason."""
    parsed = _responses(responses)
    reason = _failure()
    return (
        parsed.select(
            "response_id",
            "requested_at",
            "dataset",
            reason.alias("reason"),
            F.try_variant_get("_json", "$.error.message", "string").alias("message"),
        )
        .where(F.col("reason").isNotNull())
    )


def select_resources(resources: DataFrame, year: str = SERVICE_YEAR) -> DataFrame:
    """Resources in CSV format (upper-cased, untrimmed) whose name mentions ``year``."""
    return resources.where(
        (F.upper(F.col("format")) == "CSV") & F.col("name").contains(year)
    ).select("response_id", "position", "name", "format")


def landing_file_name(name: Column) -> Column:
    """Landing file of a resource: name ('unknown' when missing) stripped of outer white space,
    lower-cased, each space made '-', then '.csv' appended, always."""
    stripped = F.regexp_replace(F.coalesce(name, F.lit("unknown")), r"(?U)^\s+|\s+$", "")
    return F.concat(F.translate(F.lower(stripped), " ", "-"), F.lit(".csv"))


def landing_names(resources: DataFrame) -> DataFrame:
    return resources.select(
        "response_id", "position", "name", landing_file_name(F.col("name")).alias("file_name")
    )


def current_resources(responses: DataFrame) -> DataFrame:
    """Resources of each dataset's latest good response (greatest requested_at, then response_id)."""
    latest = good_responses(responses).groupBy("dataset").agg(
        F.max_by(F.struct("response_id", "requested_at", "_json"), F.struct("requested_at", "response_id")).alias("_latest")
    )
    return _listed(latest.select("dataset", "_latest.*"))


def catalog_run_gate(responses: DataFrame, year: str = SERVICE_YEAR, report_only: bool = False) -> DataFrame:
    """Per dataset its newest response: whether it is good, how many files of the year it lists,
    and when the dataset last had a good one.

    Raises an error that names every dataset whose newest response is bad, unless ``report_only``.
    """
    status = F.coalesce(_failure(), F.lit("ok"))
    listed = F.try_variant_get("_json", "$.result.resources", "array<variant>")
    wanted = F.filter(
        listed,
        lambda r: (F.upper(F.try_variant_get(r, "$.format", "string")) == "CSV")
        & F.contains(F.try_variant_get(r, "$.name", "string"), F.lit(year)),
    )
    judged = _responses(responses).select(
        "dataset",
        "response_id",
        "requested_at",
        status.alias("status"),
        F.when(status == "unsuccessful", F.try_variant_get("_json", "$.error.message", "string")).alias("message"),
        F.when(status == "ok", F.coalesce(F.size(wanted), F.lit(0)).cast("bigint")).alias("n_selected"),
    )
    newest = F.struct("response_id", "requested_at", "status", "message", "n_selected")
    report = judged.groupBy("dataset").agg(
        F.max_by(newest, F.struct("requested_at", "response_id")).alias("_newest"),
        F.max(F.when(F.col("status") == "ok", F.col("requested_at"))).alias("last_good_at"),
    ).select("dataset", "_newest.*", "last_good_at")
    if not report_only:
        bad = report.where("status <> 'ok'").select("dataset", "status").orderBy("dataset").collect()
        if bad:
            raise ValueError("failed catalogue responses: " + ", ".join(f"{r.dataset} ({r.status})" for r in bad))
    return report


def catalog_name_conflicts(responses: DataFrame) -> DataFrame:
    """Resources of the current catalogue that map to the same landing file name."""
    named = current_resources(responses).withColumn("file_name", landing_file_name(F.col("name")))
    return (
        named.groupBy("dataset", "file_name")
        .agg(
            F.array_sort(F.collect_list("position")).alias("positions"),
            F.min("position").alias("winner"),
            F.count(F.lit(1)).cast("int").alias("n"),
        )
        .where(F.col("n") >= 2)
    )


def landed_files_not_in_catalog(landed: DataFrame, responses: DataFrame) -> DataFrame:
    """Landed CSV files that no resource of any good response explains."""
    names = flatten_catalog(responses).select(landing_file_name(F.col("name")).alias("file_name")).distinct()
    return landed.where(is_csv_name("file_name")).join(names, "file_name", "left_anti").select(
        "path", "file_name", "size_bytes", "modified_at"
    )


def catalog_resource_history(responses: DataFrame) -> DataFrame:
    """When each resource first and last appeared, and its latest name and format."""
    resources = flatten_catalog(responses).where(F.col("resource_id").isNotNull())
    latest_first = F.struct(
        F.col("requested_at"), F.col("response_id"), (-F.col("position")).alias("_neg_pos")
    )
    return resources.groupBy("dataset", "resource_id").agg(
        F.min("requested_at").alias("first_seen"),
        F.max("requested_at").alias("last_seen"),
        F.count_distinct("response_id").alias("n_responses"),
        F.max_by(F.struct("name", "format"), latest_first).alias("_latest"),
        (F.count(F.lit(1)) > F.count_distinct("response_id")).alias("listed_twice"),
    ).select(
        "dataset", "resource_id", "first_seen", "last_seen", "n_responses",
        F.col("_latest.name").alias("name"), F.col("_latest.format").alias("format"), "listed_twice",
    )


def pending_resources(resources: DataFrame, landed: DataFrame) -> DataFrame:
    """Resources (with a ``file_name`` column) whose landing file is not among the landed
    files, compared exactly; a partial download counts as landed."""
    return resources.join(landed.select("file_name").distinct(), "file_name", "left_anti")


def catalog_download_plan(responses: DataFrame, landed: DataFrame, year: str = SERVICE_YEAR) -> DataFrame:
    """The year's CSV resources of each dataset's current catalogue whose file has not landed.

    Of resources sharing a landing name the lowest position wins, as a download would keep it.
    """
    wanted = (
        current_resources(responses)
        .where((F.upper(F.col("format")) == "CSV") & F.col("name").contains(year))
        .withColumn("file_name", landing_file_name(F.col("name")))
    )
    first = wanted.groupBy("dataset", "file_name").agg(
        F.min_by(F.struct("position", "name", "url"), F.col("position")).alias("_r")
    )
    return pending_resources(first, landed).select(
        "dataset", "file_name",
        F.col("_r.position").alias("position"), F.col("_r.name").alias("name"), F.col("_r.url").alias("url"),
    )


def landing_inventory(landed: DataFrame) -> DataFrame:
    """Landed CSV files with their size in MiB, plus a total row (file_name NULL)."""
    files = landed.where(is_csv_name("file_name")).select("file_name", "size_bytes")
    total = files.agg(F.coalesce(F.sum("size_bytes"), F.lit(0)).cast("bigint").alias("size_bytes")).select(
        F.lit(None).cast("string").alias("file_name"), "size_bytes"
    )
    return files.unionByName(total).withColumn("size_mib", F.col("size_bytes") / 1048576.0)
