"""Jobs over the prediction log: request totals and per-minute rates, latency,
prediction mix, per-model summaries, exports and request validation.

The log is append-only and retried writes repeat a row, so rows repeating a
``request_id`` count once wherever requests are counted.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from modelyard.functions.labels import decode_class, is_classifier_with_names
from modelyard.functions.text import NUMBER_PATTERN, strip_ws
from modelyard.operators import monitor
from modelyard.session import job_store, read_table
from modelyard.sources.io import append_lines, write_table

READMISSION_MODEL = "diabetes-readmission-model"
HOUSE_MODEL = "house-price-model"
PREDICTION_MIX_AS_OF = datetime(2026, 3, 31, 23, 0, 0, tzinfo=timezone.utc)


def inference_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "inference_log")


def unique_requests(log: DataFrame) -> DataFrame:
    """One row per request_id (repeats of a request are copies)."""
    return log.dropDuplicates(["request_id"])


def prediction_mix(spark: SparkSession, data_dir: str, as_of: datetime = PREDICTION_MIX_AS_OF) -> DataFrame:
    """Readmission predictions in the hour up to ``as_of``, labelled at risk or not."""
    ts = F.col("inference_timestamp")
    end = F.lit(as_of).cast("timestamp")
    log = inference_log(spark, data_dir).filter(
        (F.col("model_name") == READMISSION_MODEL) & (F.col("status") == "success") & F.col("prediction").isNotNull()
        & (ts > end - F.expr("INTERVAL 1 HOUR")) & (ts <= end))
    counts = unique_requests(log).groupBy("prediction").agg(F.count(F.lit(1)).alias("count"))
    risk = F.when(F.col("prediction") == 1, "at risk").otherwise("not at risk")
    return counts.select("prediction", risk.alias("risk"), "count")


def request_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """All, successful and failed requests per model."""
    return monitor.request_totals(unique_requests(inference_log(spark, data_dir)), ["model_name"])


def _minute() -> Column:
    return F.date_trunc("minute", F.col("inference_timestamp")).alias("minute")


def request_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per second in each UTC minute, by status."""
    log = unique_requests(inference_log(spark, data_dir))
    t = log.groupBy(_minute(), "status").agg(F.count(F.lit(1)).alias("requests"))
    return t.withColumn("rate", F.col("requests") / 60.0)


def error_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed share of requests in each UTC minute (divisor floored at 0.001 per second)."""
    log = unique_requests(inference_log(spark, data_dir))
    t = log.groupBy(_minute()).agg(F.count(F.lit(1)).alias("requests"),
                                  F.count_if(F.col("status") == "error").alias("errors"))
    rate = (F.col("errors") / 60.0) / F.greatest(F.col("requests") / 60.0, F.lit(0.001))
    return t.withColumn("error_rate", rate)


def mean_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean response time of successful requests in each UTC minute."""
    log = unique_requests(inference_log(spark, data_dir).filter(F.col("status") == "success"))
    t = log.groupBy(_minute()).agg(F.count(F.lit(1)).alias("successes"),
                                  F.sum("response_time_ms").alias("_sum"))
    mean = (F.col("_sum") / 60.0) / F.greatest(F.col("successes") / 60.0, F.lit(0.001))
    return t.select("minute", "successes", mean.alias("mean_latency_ms"))


def latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, 95th and 99th percentile latency per five-minute window from cumulative buckets."""
    log = unique_requests(inference_log(spark, data_dir).filter(F.col("status") == "success"))
    return monitor.latency_quantiles(log, "inference_timestamp", "response_time_ms", 300)


def approx_latency_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate latency quantiles per model (rank error at most n / accuracy)."""
    log = inference_log(spark, data_dir).filter(F.col("status") == "success")
    q = F.percentile_approx("response_time_ms", [0.5, 0.95, 0.99], accuracy)
    t = log.groupBy("model_name").agg(F.count(F.lit(1)).alias("requests"), q.alias("_q"))
    return t.select("model_name", "requests", F.col("_q")[0].alias("p50_ms"), F.col("_q")[1].alias("p95_ms"),
                    F.col("_q")[2].alias("p99_ms"))


CPU_COUNTER = "process_cpu_seconds_total"
MEMORY_GAUGE = "process_resident_memory_bytes"


def resource_usage(spark: SparkSession, data_dir: str, seconds: int = 300) -> DataFrame:
    """CPU seconds per second and latest resident memory per pod and five-minute window."""
    samples = read_table(spark, data_dir, "resource_samples").dropDuplicates(["series", "metric", "sample_ts"])
    cpu = monitor.counter_increases(samples.filter(F.col("metric") == CPU_COUNTER), ["series"], "sample_ts", "value")
    cpu = (cpu.groupBy("series", monitor.window_start(F.col("sample_ts"), seconds).alias("window_start"))
           .agg((F.sum("increase") / float(seconds)).alias("cpu_per_second")))
    mem = (samples.filter(F.col("metric") == MEMORY_GAUGE)
           .groupBy("series", monitor.window_start(F.col("sample_ts"), seconds).alias("window_start"))
           .agg(F.max_by("value", "sample_ts").alias("memory_bytes")))
    return cpu.join(mem, ["series", "window_start"], "full_outer").select(
        "series", "window_start", "cpu_per_second", "memory_bytes")


def scoring_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model: successes, errors, latency range and mean, named class counts, first five errors."""
    log = unique_requests(inference_log(spark, data_dir))
    base = log.groupBy("model_name").agg(
        F.count_if(F.col("status") == "success").alias("successes"),
        F.count_if(F.col("status") == "error").alias("errors"),
        F.min("response_time_ms").alias("min_ms"), F.max("response_time_ms").alias("max_ms"),
        F.avg("response_time_ms").alias("mean_ms"))
    named = log.filter((F.col("status") == "success") & F.col("prediction").isNotNull()
                       & is_classifier_with_names(F.col("model_name")))
    per_class = named.groupBy("model_name", decode_class(F.col("model_name"), F.col("prediction")).alias("name")) \
        .agg(F.count(F.lit(1)).alias("n"))
    classes = per_class.groupBy("model_name").agg(
        F.map_from_entries(F.collect_list(F.struct("name", "n"))).alias("class_counts"))
    # top five per model: the row_number filter is applied per partition before the shuffle
    order = Window.partitionBy("model_name").orderBy("inference_timestamp", "request_id")
    errs = (log.filter(F.col("status") == "error").withColumn("_k", F.row_number().over(order))
            .filter(F.col("_k") <= 5)
            .groupBy("model_name")
            .agg(F.transform(F.array_sort(F.collect_list(F.struct("_k", "error_message"))),
                             lambda s: s["error_message"]).alias("first_errors")))
    out = base.join(classes, "model_name", "left").join(errs, "model_name", "left")
    class_counts = F.when(is_classifier_with_names(F.col("model_name")),
                          F.coalesce(F.col("class_counts"), F.create_map().cast("map<string,bigint>")))
    return out.select("model_name", "successes", "errors", "min_ms", "max_ms", "mean_ms",
                      class_counts.alias("class_counts"),
                      F.coalesce(F.col("first_errors"), F.array().cast("array<string>")).alias("first_errors"))


def filter_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log rows not served by the champion alias, rows without an alias included."""
    log = inference_log(spark, data_dir)
    return log.filter(~F.col("model_alias").eqNullSafe("champion")).select("request_id", "model_name", "model_alias")


def stamp_request_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data-derived request ids (epoch ms and a stable payload hash) and latency to two places."""
    log = inference_log(spark, data_dir)
    stamped = F.concat(F.unix_millis(F.col("inference_timestamp")).cast("string"), F.lit("-"),
                       F.pmod(F.xxhash64("input_payload"), F.lit(1000000)).cast("string"))
    return log.select("request_id", stamped.alias("stamped_id"),
                      F.bround("response_time_ms", 2).alias("latency_ms"))


def decode_class_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display names of logged penguin and forest-cover class codes."""
    log = unique_requests(inference_log(spark, data_dir).filter(is_classifier_with_names(F.col("model_name"))))
    return log.select("request_id", "model_name", "prediction",
                      decode_class(F.col("model_name"), F.col("prediction")).alias("label_name"))


TEXT_LIMIT = 255


def stringify(df: DataFrame, limit: int = TEXT_LIMIT) -> DataFrame:
    """Every column as text cut to ``limit`` characters; NULL as ''; UTC timestamps with microseconds."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        kind = f.dataType.typeName()
        if kind.startswith("timestamp"):
            c = F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS")
        else:
            c = c.cast("string")
        cols.append(F.coalesce(F.substring(c, 1, limit), F.lit("")).alias(f.name))
    return df.select(*cols)


def stringify_inference_log(spark: SparkSession, data_dir: str, mode: str = "replace") -> DataFrame:
    """Render the log into an all-text table for a text-only store, written with ``mode``."""
    text = stringify(inference_log(spark, data_dir))
    path = f"{job_store(spark, 'stringify_inference_log')}/inference_log_text"
    write_table(text, path, mode)
    return spark.read.parquet(path)


def export_prediction_jsonl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successful predictions as JSON lines of timestamp, model, features and label."""
    log = unique_requests(inference_log(spark, data_dir).filter(F.col("status") == "success"))
    keep_nulls = {"ignoreNullFields": "false"}
    head = F.to_json(F.struct(
        F.date_format("inference_timestamp", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'").alias("timestamp"),
        F.col("model_name").alias("model")), keep_nulls)
    tail = F.to_json(F.struct(F.col("prediction").alias("label")), keep_nulls)
    parsed = F.try_parse_json("input_payload")
    # the payload text is kept as logged (numbers keep their spelling) unless it spans lines
    features = (F.when(parsed.isNull(), F.lit("null"))
                .when(F.col("input_payload").contains("\n"), F.to_json(parsed))
                .otherwise(F.col("input_payload")))
    line = F.concat(F.expr("substring(_head, 1, length(_head) - 1)"), F.lit(',"features":'), features,
                    F.lit(","), F.expr("substring(_tail, 2)"))
    lines = (log.withColumn("_head", head).withColumn("_tail", tail)
             .select("request_id", line.alias("line")))
    path = f"{job_store(spark, 'export_prediction_jsonl')}/predictions_jsonl"
    append_lines(lines.select("line"), path)
    return lines


# Request model of the house-price service: name, type, default (None: optional).
HOUSE_REQUEST_FIELDS = [
    ("bed", "double", 3.0), ("bath", "double", 2.0), ("acre_lot", "double", 0.25), ("house_size", "double", 1500.0),
    ("status", "string", "ready for sale"), ("city", "string", "Bogotá"), ("state", "string", "Cundinamarca"),
    ("brokered_by", "long", None), ("street", "string", None), ("zip_code", "string", None),
    ("prev_sold_date", "string", None),
]


def _validated_field(name: str, kind: str, default):
    """(value, error) of one request field read from the parsed payload ``_v``."""
    path = f"$.{name}"
    typ = F.expr(f"schema_of_variant(variant_get(_v, '{path}'))")
    absent = typ.isNull()
    is_null = typ == "VOID"
    is_num = typ.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") | typ.startswith("DECIMAL")
    is_text = typ == "STRING"
    text = F.expr(f"try_variant_get(_v, '{path}', 'string')")
    num = F.when(is_num, F.expr(f"try_variant_get(_v, '{path}', 'double')")) \
        .when(is_text & strip_ws(text).rlike(NUMBER_PATTERN), strip_ws(text).try_cast("double"))
    if kind == "double":
        good = num
    elif kind == "long":
        good = F.when(num == F.floor(num), num.cast("long"))
    else:
        good = F.when(is_text, text)
    default_lit = F.lit(default).cast(kind) if default is not None else F.lit(None).cast(kind)
    value = F.when(absent, default_lit).when(is_null, F.lit(None).cast(kind)).otherwise(good)
    if default is None:
        error = ~absent & ~is_null & good.isNull()
    else:
        error = ~absent & (is_null | good.isNull())
    return value, error


def validate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type house-price request payloads: defaults for absent fields, errors listed per row."""
    log = unique_requests(inference_log(spark, data_dir).filter(F.col("model_name") == HOUSE_MODEL))
    t = log.select("request_id", F.try_parse_json("input_payload").alias("_v"))
    values, errors = [], []
    for name, kind, default in HOUSE_REQUEST_FIELDS:
        value, error = _validated_field(name, kind, default)
        values.append(value.alias(name))
        errors.append(F.when(error, F.lit(name)))
    return t.select("request_id", *values, F.array_compact(F.array(*errors)).alias("errors"))


def failure_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failures at most five minutes apart as one incident, with all requests made while it lasted."""
    log = unique_requests(inference_log(spark, data_dir)).select(
        "inference_timestamp", "status", "model_name", "error_message", "response_time_ms")
    failed = monitor.start_of_run(log.where("status = 'error'"), "inference_timestamp", "5 MINUTES")
    incidents = failed.groupBy("started_at").agg(
        F.max("inference_timestamp").alias("ended_at"), F.count("*").alias("errors"),
        F.array_sort(F.collect_set("model_name")).alias("models"))
    # equal counts: the smallest message
    messages = failed.where("error_message IS NOT NULL").groupBy("started_at", "error_message").agg((-F.count("*")).alias("n"))
    main = messages.groupBy("started_at").agg(F.min(F.struct("n", "error_message"))["error_message"].alias("main_error"))
    hours = F.sequence(F.date_trunc("hour", "started_at"), F.date_trunc("hour", "ended_at"), F.expr("INTERVAL 1 HOUR"))
    spans = incidents.select("started_at", "ended_at", F.explode(hours).alias("hour"))
    met = log.withColumn("hour", F.date_trunc("hour", "inference_timestamp")).join(spans, "hour").where(
        "inference_timestamp BETWEEN started_at AND ended_at")
    traffic = met.groupBy("started_at").agg(F.count("*").alias("requests"), F.avg("response_time_ms").alias("mean_ms"))
    return incidents.join(traffic, "started_at").join(main, "started_at", "left").select(
        "started_at", "ended_at", "errors", "requests", (F.col("errors") / F.col("requests")).alias("error_rate"),
        "mean_ms", "models", "main_error")
