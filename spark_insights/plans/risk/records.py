"""Validate scoring requests against the patient record schema and conform them to the
model's feature layout.

Payloads are parsed once into Spark's VARIANT type, which keeps each JSON value's type,
so a number and a numeric string can both be coerced while other text is an error.
Every field is checked by column expressions in the same projection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_insights.session import cut_lineage, scratch_path
from spark_insights.sources.tables import read_table

# History and finding flags (0/1), in model order, with their defaults.
FLAGS = [
    "DM", "HTN", "Current_Smoker", "EX_Smoker", "FH", "Obesity", "CRF", "CVA", "Airway_disease",
    "Thyroid_Disease", "CHF", "DLP", "Edema", "Weak_Peripheral_Pulse", "Lung_rales", "Systolic_Murmur",
    "Diastolic_Murmur", "Typical_Chest_Pain", "Dyspnea", "Atypical", "Nonanginal", "Exertional_CP",
    "LowTH_Ang", "Q_Wave", "St_Elevation", "St_Depression", "Tinversion", "LVH", "Poor_R_Progression",
]
FLAGS_DEFAULT_ONE = {"FH", "Obesity", "DLP", "Typical_Chest_Pain", "Dyspnea"}
# Integer fields and their defaults.
INTEGERS = {"Age": 50, "BP": 110, "PR": 65, "Function_Class": 2, "Region_RWMA": 0, "VHD": 0}
# Real-valued fields and their defaults.
DOUBLES = {"Weight": 89.0, "Length": 159.0, "BMI": 35.2, "FBS": 90.0, "CR": 0.9, "TG": 95.0, "LDL": 140.0,
           "HDL": 35.0, "BUN": 18.0, "ESR": 14.0, "HB": 12.9, "K": 4.3, "Na": 143.0, "WBC": 7900.0,
           "Lymph": 30.0, "Neut": 65.0, "PLT": 260.0, "EF_TTE": 55.0}
SEX_DEFAULT = "Female"
LABELS = {"CAD": 1, "Normal": 0}
# Numeric model features after the flags, in model order.
OTHER_FEATURES = ["Age", "Weight", "Length", "BMI", "BP", "PR", "Function_Class", "Region_RWMA", "VHD",
                  "FBS", "CR", "TG", "LDL", "HDL", "BUN", "ESR", "HB", "K", "Na", "WBC", "Lymph", "Neut",
                  "PLT", "EF_TTE"]
FEATURES = ["Sex_Male"] + [f"{f}_1" for f in FLAGS] + OTHER_FEATURES


NUMERIC_FIELDS = [(f, True, 1 if f in FLAGS_DEFAULT_ONE else 0, "int") for f in FLAGS] + \
    [(f, True, d, "int") for f, d in INTEGERS.items()] + [(f, False, d, "double") for f, d in DOUBLES.items()]
TEXT_FIELDS = [("Sex", SEX_DEFAULT), ("Cath", None)]


NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def validate(requests: DataFrame) -> DataFrame:
    """Typed fields with defaults, ``status``, sorted ``errors`` and ``n_defaulted`` per request.

    Three narrow projections: pull each field's text and JSON type out of the parsed
    payload, coerce numbers, then check and default. Staging keeps every generated
    method small and evaluates each extraction once.
    """
    fields = [f for f, *_ in NUMERIC_FIELDS] + [f for f, _ in TEXT_FIELDS]
    v = F.try_parse_json("payload")
    parsed = requests.select("request_id", "received_at", "payload", v.alias("__v"))
    extracted = parsed.select(
        "request_id", "received_at", "payload",
        F.coalesce(F.schema_of_variant("__v").startswith("OBJECT"), F.lit(False)).alias("__obj"),
        *[F.try_variant_get("__v", f"$.{f}", "string").alias(f"t_{f}") for f in fields],
        *[F.schema_of_variant(F.try_variant_get("__v", f"$.{f}", "variant")).alias(f"k_{f}") for f in fields])
    coerced = extracted.select(
        "*", *[F.when((F.col(f"k_{f}") != "BOOLEAN") & F.trim(f"t_{f}").rlike(NUMBER), F.expr(f"try_cast(trim(t_{f}) AS DOUBLE)")).alias(f"n_{f}")
               for f, *_ in NUMERIC_FIELDS])
    typed, errors, defaulted = [], [], []
    for f, whole, default, cast in NUMERIC_FIELDS:
        num, absent = F.col(f"n_{f}"), F.col(f"t_{f}").isNull()
        ok = num.isNotNull() & ~F.isnan(num) & (F.abs(num) != F.lit(float("inf")))
        if whole:
            ok = ok & num.between(-2**31, 2**31 - 1) & (num == F.rint(num))
        typed.append(F.when(absent, F.lit(default)).when(ok, num).cast(cast).alias(f))
        errors.append(F.when(~absent & ~ok, F.lit(f)))
        defaulted.append(absent.cast("int"))
    for f, default in TEXT_FIELDS:
        text, absent = F.col(f"t_{f}"), F.col(f"t_{f}").isNull()
        ok = F.col(f"k_{f}").startswith("STRING")
        typed.append(F.when(absent, F.lit(default)).when(ok, text).cast("string").alias(f))
        errors.append(F.when(~absent & ~ok, F.lit(f)))
        if default is not None:
            defaulted.append(absent.cast("int"))
    is_object = F.col("__obj")
    errs = F.array_sort(F.array_compact(F.array(*errors)))
    n_def = F.aggregate(F.array(*defaulted), F.lit(0), lambda acc, x: acc + x)
    checked = coerced.select("request_id", "received_at", "payload", "__obj",
                             F.when(is_object, errs).otherwise(F.array().cast("array<string>")).alias("errors"),
                             F.when(is_object, n_def).otherwise(F.lit(0)).cast("int").alias("n_defaulted"),
                             *typed)
    status = F.when(~is_object, "unparsable").when(F.size("errors") > 0, "invalid").otherwise("ok")
    # Materialised: later filters on status would otherwise be pushed below these
    # projections and re-expand every field check into the filter.
    return cut_lineage(checked.select("request_id", "received_at", "payload", status.alias("status"), "errors",
                          "n_defaulted", *[c for c in checked.columns if c not in
                                           ("request_id", "received_at", "payload", "__obj", "errors",
                                            "n_defaulted")]))


def conform_wide(valid: DataFrame) -> DataFrame:
    """Valid records in the model's feature names and order (Cath dropped, Sex as Sex_Male,
    flags suffixed ``_1``), as doubles."""
    return valid.select(
        "request_id",
        (F.col("Sex") == "Male").cast("double").alias("Sex_Male"),
        *[F.col(f).cast("double").alias(f"{f}_1") for f in FLAGS],
        *[F.col(f).cast("double").alias(f) for f in OTHER_FEATURES])


def conform_long(valid: DataFrame) -> DataFrame:
    """One row per (request, expected feature) with its value; a missing feature is 0."""
    wide = conform_wide(valid)
    cells = F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.coalesce(F.col(f), F.lit(0.0)).alias("value"))
                                for f in FEATURES]))
    return wide.select("request_id", cells.alias("c")).select("request_id", "c.feature", "c.value")


def request_validation_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    checked = validate(read_table(spark, root, "risk_requests"))
    out = out or scratch_path(spark, "risk-requests")
    if out:
        checked.where("status = 'ok'").drop("payload").write.parquet(f"{out}/valid")
        checked.where("status <> 'ok'").select("request_id", "received_at", "payload", "status", "errors") \
            .write.parquet(f"{out}/quarantine")
    return checked.select("request_id", "status", "errors", "n_defaulted")


def feature_conform_job(spark: SparkSession, root: str) -> DataFrame:
    return conform_long(validate(read_table(spark, root, "risk_requests")).where("status = 'ok'"))
