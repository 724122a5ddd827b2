"""Cleaning operators: strict parsing, label normalization, deduplication, imputation and
family-specific cleaning recipes. Everything is a projection, filter or grouped aggregate."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowguard.functions.columns import (
    clean_attack_name, flag_label, parse_decimal_long, parse_finite_double, strip_ws,
)
from flowguard.schema import KDD_FEATURES, TON_TEXT_COLUMNS

NUMERIC_TYPES = {"bigint", "int", "double", "float", "smallint", "tinyint", "long", "integer"}


def drop_garbage_rows(df: DataFrame, col: str, rule: str = "numeric") -> DataFrame:
    """Keep rows whose ``col`` is a number: 'numeric' parses a finite decimal number; 'digits'
    requires ASCII digits only once dots are removed."""
    if rule == "numeric":
        return df.where(parse_finite_double(col).isNotNull())
    if rule == "digits":
        return df.where(F.regexp_replace(strip_ws(col), r"\.", "").rlike(r"^[0-9]+$"))
    raise ValueError(f"unknown rule {rule!r}")


def coerce_numeric(df: DataFrame, cols, integer_cols=(), default=0) -> DataFrame:
    """Parse text columns as numbers; parse failures and nulls become ``default``."""
    out = df
    for c in cols:
        out = out.withColumn(c, F.coalesce(parse_finite_double(c), F.lit(float(default))))
    for c in integer_cols:
        out = out.withColumn(c, F.coalesce(parse_decimal_long(c), F.lit(int(default)).cast("bigint")))
    return out


def binarize_name(name_col) -> F.Column:
    """0 when the cleaned attack name is 'normal', else 1 (null or empty names are attacks)."""
    name = clean_attack_name(name_col)
    return F.when(name == "normal", F.lit(0)).otherwise(F.lit(1)).cast("int")


def normalize_unsw_category(cat_col) -> F.Column:
    """Trim and lower-case an attack category; 'backdoors' becomes 'backdoor'."""
    c = F.lower(strip_ws(cat_col))
    return F.when(c == "backdoors", F.lit("backdoor")).otherwise(c)


def map_attack_category(df: DataFrame, taxonomy: DataFrame, name_col: str, out: str = "category",
                        include_nsl_only: bool = True) -> DataFrame:
    """Look up each cleaned attack name's category in the taxonomy; unknown names give null.

    The taxonomy is a fixed list of names (tens of rows), so it is joined by broadcast."""
    t = taxonomy if include_nsl_only else taxonomy.where(~F.col("nsl_only"))
    t = t.select(F.col("name").alias("_tax_name"), F.col("category").alias(out))
    return df.join(F.broadcast(t), df[name_col] == t["_tax_name"], "left").drop("_tax_name")


def dedupe_rows(df: DataFrame, key: str, data_cols, first_name=None, count_name=None) -> DataFrame:
    """One row per group of rows equal in ``data_cols`` (nulls equal): the lowest ``key`` wins.

    A grouped aggregate with map-side combining, so a heavily repeated row costs one partial
    row per task rather than one hot reducer."""
    aggs = [F.min(key).alias(first_name or key)]
    if count_name:
        aggs.append(F.count(F.lit(1)).alias(count_name))
    return df.groupBy(*data_cols).agg(*aggs)


def clean_unsw(raw: DataFrame) -> DataFrame:
    """UNSW-NB15 cleaning: drop rows whose sbytes is not numeric, label from ``Label``, clean the
    category and service. All source columns stay, with ``sbytes`` parsed and ``flow_id`` added."""
    kept = raw.where(parse_finite_double("sbytes").isNotNull())
    label = flag_label("Label")
    cat = normalize_unsw_category("attack_cat")
    cat = (F.when(F.col("attack_cat").isNull() | (cat == ""),
                  F.when(label == 0, F.lit("normal")).otherwise(F.lit("unknown")))
           .otherwise(cat))
    return (kept.withColumn("flow_id", F.col("row_id"))
            .withColumn("sbytes", parse_finite_double("sbytes"))
            .withColumn("binary_label", label)
            .withColumn("attack_cat", cat)
            .withColumn("service", F.coalesce(F.lower(strip_ws("service")), F.lit("-"))))


def quarantine_unsw(raw: DataFrame) -> DataFrame:
    """UNSW rows whose sbytes does not parse, with their row_id and raw value."""
    return (raw.where(parse_finite_double("sbytes").isNull())
            .select("row_id", "source_part", F.col("sbytes").alias("raw_sbytes")))


def clean_kdd_labels(df: DataFrame, taxonomy: DataFrame, include_nsl_only: bool) -> DataFrame:
    """Clean the attack name, add its category and the 0/1 label."""
    out = df.withColumn("label", clean_attack_name("label"))
    out = map_attack_category(out, taxonomy, "label", include_nsl_only=include_nsl_only)
    return out.withColumn("binary_label", F.when(F.col("label") == "normal", 0).otherwise(1).cast("int"))


def clean_kdd(raw: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """KDD'99 cleaning: normalized names, categories, labels; exact repeats (all 41 features and
    the cleaned name) collapse to the row with the lowest row_id, which becomes ``flow_id``."""
    named = raw.withColumn("label", clean_attack_name("label"))
    unique = dedupe_rows(named, "row_id", KDD_FEATURES + ["label"], first_name="flow_id")
    return clean_kdd_labels(unique, taxonomy, include_nsl_only=False)


def clean_nsl(raw: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """NSL-KDD cleaning: every row stays; split from source_file; difficulty dropped."""
    out = (raw.withColumn("flow_id", F.col("row_id")).withColumn("split", F.col("source_file"))
           .withColumn("label", F.lower(strip_ws("label"))))
    out = map_attack_category(out, taxonomy, "label", include_nsl_only=True)
    out = out.withColumn("binary_label", F.when(F.col("label") == "normal", 0).otherwise(1).cast("int"))
    return out.drop("difficulty", "source_file")


def impute_constant(df: DataFrame, numeric_cols=None, string_cols=None, number=0, text="-") -> DataFrame:
    """Numeric nulls to ``number`` and string nulls to ``text`` (all columns by default)."""
    types = dict(df.dtypes)
    if numeric_cols is None:
        numeric_cols = [c for c, t in types.items() if t in NUMERIC_TYPES]
    if string_cols is None:
        string_cols = [c for c, t in types.items() if t == "string"]
    out = df
    for c in numeric_cols:
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit(number).cast(types[c])))
    for c in string_cols:
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit(text)))
    return out


def clean_ton(raw: DataFrame) -> DataFrame:
    """ToN-IoT cleaning: nulls filled (text '-', numbers 0), free text dropped, label kept."""
    filled = impute_constant(raw.drop(*TON_TEXT_COLUMNS))
    return (filled.withColumn("flow_id", F.col("row_id"))
            .withColumn("binary_label", F.col("label").cast("int")))


def filter_iot_profile(df: DataFrame, max_bytes=512, max_iat=0.5, bytes_cols=("sbytes", "dbytes"),
                       iat_col="Sintpkt", service_col="service") -> DataFrame:
    """Small IoT-like exchanges: total bytes <= max_bytes, inter-arrival <= max_iat and a known
    service (not null, '-', 'unknown' or 'nan' once trimmed). Nulls fail the comparisons."""
    svc = strip_ws(service_col)
    total = F.col(bytes_cols[0]) + F.col(bytes_cols[1])
    return df.where((total <= max_bytes) & (F.col(iat_col) <= max_iat) & svc.isNotNull()
                    & ~svc.isin("-", "unknown", "nan"))
