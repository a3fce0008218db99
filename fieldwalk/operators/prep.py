"""Table preparation for modelling: versions, splits, balancing, imputation, encoding, scaling.

Every statistic is learned from training rows only and then applied to all
rows.  Statistics are small aggregates (a median, a vocabulary of a
categorical column, a mean and a deviation) joined or broadcast back to the
rows; no step ranks a whole class in one task (see ``selection``) or keeps a
whole column in one buffer (see ``functions.quantiles``).
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldwalk.functions.hashing import md5_hex, md5_prefix_int
from fieldwalk.functions.quantiles import exact_quantile, exact_quantiles
from fieldwalk.functions.geo import is_missing
from fieldwalk.operators.selection import first_k_flag
from fieldwalk.session import spread
from fieldwalk.sources.tables import PROSPECTS

NUMERIC_FEATURES = ("employees", "floor_area", "fee_value")
CATEGORICAL_FEATURES = ("category", "segment")
NULL_NAME = "<null>"


def _missing(c: str, df: DataFrame) -> Column:
    """NULL, or NaN for floating columns."""
    if isinstance(df.schema[c].dataType, (T.DoubleType, T.FloatType)):
        return is_missing(c)
    return F.col(c).isNull()


# --- versions and splits --------------------------------------------------------

def latest_versions(prospects: DataFrame) -> DataFrame:
    """One row per id: the delivered row with the greatest ``updated_at``.

    A grouped ``max`` over a struct led by ``updated_at``; the partial
    aggregate runs before the shuffle, so an id delivered millions of times
    costs one row per task.  Id and ``updated_at`` determine a row, so
    equal structs are copies.
    """
    others = [c for c in prospects.columns if c not in ("id", "updated_at")]
    best = prospects.groupBy("id").agg(F.max(F.struct("updated_at", *others)).alias("__v"))
    return best.select(*[F.col("id") if c == "id" else F.col("__v." + c).alias(c) for c in prospects.columns])


def labelled(latest: DataFrame) -> DataFrame:
    return latest.where(F.col("signed").isNotNull())


def hash_split(rows: DataFrame, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """The rows with ``split``: 'test' when md5 bucket mod 1000 is below test_size × 1000."""
    h = md5_prefix_int(F.col("id"), seed)
    return rows.withColumn("split", F.when(F.pmod(h, F.lit(1000)) < F.lit(test_size * 1000), F.lit("test"))
                           .otherwise(F.lit("train")))


def _round_half_up(x: Column) -> Column:
    return F.floor(x + F.lit(0.5)).cast("long")


def stratified_split(rows: DataFrame, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """id, signed, split with exactly round(test_size × n) test rows per class."""
    keyed = rows.select("id", "signed", md5_hex(F.col("id"), seed).alias("__h"))
    ks = rows.groupBy("signed").agg(_round_half_up(F.lit(test_size) * F.count(F.lit(1))).alias("k"))
    flagged = first_k_flag(keyed, "signed", "__h", ["id"], ks, "__test")
    return flagged.select("id", "signed", F.when(F.col("__test"), "test").otherwise("train").alias("split"))


# --- balancing ------------------------------------------------------------------

def class_sizes(train: DataFrame, label: str = "signed") -> DataFrame:
    return train.groupBy(label).agg(F.count(F.lit(1)).alias("n"))


def oversample(train: DataFrame, seed: int = 42, label: str = "signed") -> DataFrame:
    """Grow every class to the size N of the largest; returns the rows with ``copy_no``.

    A class of n rows repeats each row floor(N / n) times, and its N mod n
    rows smallest by md5 of '<id>:<seed>' once more.
    """
    sizes = class_sizes(train, label)
    big = sizes.agg(F.max("n")).first()[0] or 0
    plan = sizes.select(label, "n", (F.lit(big) % F.col("n")).alias("k"),
                        F.floor(F.lit(big) / F.col("n")).cast("int").alias("__base"))
    keyed = train.withColumn("__h", md5_hex(F.col("id"), seed))
    flagged = first_k_flag(keyed, label, "__h", ["id"], plan.select(label, "k"), "__extra")
    with_base = flagged.join(F.broadcast(plan.select(label, "__base")), label)
    copies = F.col("__base") + F.when(F.col("__extra"), 1).otherwise(0)
    return (with_base.withColumn("copy_no", F.explode(F.sequence(F.lit(1), copies)))
            .drop("__h", "__extra", "__base"))


def undersample(train: DataFrame, seed: int = 42, label: str = "signed",
                hash_parts: Sequence[str] = ("id",), tiebreak: Sequence[str] = ("id",)) -> DataFrame:
    """Keep in every class as many rows as the smallest class has, smallest md5 first."""
    sizes = class_sizes(train, label)
    small = sizes.agg(F.min("n")).first()[0] or 0
    ks = sizes.select(label, F.lit(small).alias("k"))
    keyed = train.withColumn("__h", md5_hex(*[F.col(c) for c in hash_parts], seed))
    return (first_k_flag(keyed, label, "__h", list(tiebreak), ks, "__keep")
            .where("__keep").drop("__h", "__keep"))


# --- outliers --------------------------------------------------------------------

def iqr_fences(values: DataFrame, col: str, k: float = 1.5) -> tuple[float | None, float | None]:
    """Q1 − k·IQR and Q3 + k·IQR, from exact quartiles with linear interpolation."""
    q1, q3 = exact_quantiles(values, col, [0.25, 0.75])
    if q1 is None or q3 is None:
        return None, None
    iqr = q3 - q1
    return q1 - k * iqr, q3 + k * iqr


def within_fences(rows: DataFrame, col: str, lower: float | None, upper: float | None) -> DataFrame:
    """Rows whose value lies within the fences, edges included, or is missing."""
    lo = F.lit(lower).cast("double")
    hi = F.lit(upper).cast("double")
    keep = is_missing(col) | ((F.col(col) >= lo) & (F.col(col) <= hi))
    return (rows.where(F.coalesce(keep, F.lit(False)))
            .withColumn("lower_fence", lo).withColumn("upper_fence", hi))


# --- categorical encodings -------------------------------------------------------

def vocabulary(train: DataFrame, col: str, keep_null: bool = False) -> DataFrame:
    """Distinct train values of ``col`` sorted by code point and numbered from 0.

    With ``keep_null`` NULL is a value of its own and sorts first.  The
    vocabulary is as large as the column's distinct values, a small table;
    the numbering runs over that table only.
    """
    values = train.select(F.col(col).alias("value")).distinct()
    if not keep_null:
        values = values.where(F.col("value").isNotNull())
    order = Window.orderBy(F.col("value").asc_nulls_first())
    return values.withColumn("index", (F.row_number().over(order) - 1).cast("int"))


# Vocabularies up to this size are broadcast to the rows.
BROADCAST_VOCABULARY = 1_000_000


def _attach_index(rows: DataFrame, vocab: DataFrame, col: str, out_col: str, null_safe: bool,
                  size: int) -> DataFrame:
    v = vocab.select(F.col("value").alias("__value"), F.col("index").alias(out_col))
    if size <= BROADCAST_VOCABULARY:
        v = F.broadcast(v)
    cond = rows[col].eqNullSafe(v["__value"]) if null_safe else (rows[col] == v["__value"])
    return rows.join(v, cond, "left").drop("__value")


def encode_index(rows: DataFrame, train: DataFrame, col: str = "category",
                 out_col: str = "category_index") -> DataFrame:
    """Index of the value in the train vocabulary; NULL for NULL; vocabulary size if unseen."""
    vocab = vocabulary(train, col)
    size = vocab.count()
    joined = _attach_index(rows, vocab, col, "__idx", null_safe=False, size=size)
    return joined.withColumn(out_col, F.when(F.col(col).isNull(), F.lit(None).cast("int"))
                             .otherwise(F.coalesce(F.col("__idx"), F.lit(size).cast("int")))).drop("__idx")


def one_hot(rows: DataFrame, train: DataFrame, col: str = "category",
            out_col: str = "category_onehot", keep_null: bool = False) -> DataFrame:
    """One indicator per train value; NULL (unless it is a value) and unseen values give zeros."""
    vocab = vocabulary(train, col, keep_null)
    size = vocab.count()
    joined = _attach_index(rows, vocab, col, "__idx", null_safe=keep_null, size=size)
    # Built from runs of zeros: one expression per value would be too long a program for many values.
    zeros, place = F.lit(0), F.col("__idx")
    hot = F.when(place.isNull(), F.array_repeat(zeros, size)).otherwise(
        F.concat(F.array_repeat(zeros, place), F.array(F.lit(1)), F.array_repeat(zeros, F.lit(size - 1) - place)))
    return joined.withColumn(out_col, hot.cast("array<int>")).drop("__idx")


def binary_encode(rows: DataFrame, train: DataFrame, col: str = "category") -> DataFrame:
    """category_code = index + 1 (0 for NULL and unseen) and its bits, most significant first."""
    vocab = vocabulary(train, col)
    size = vocab.count()
    joined = _attach_index(rows, vocab, col, "__idx", null_safe=False, size=size)
    code = F.coalesce(F.col("__idx") + 1, F.lit(0)).cast("int")
    width = max(1, size.bit_length())
    bits = F.array(*[F.shiftright(F.col("category_code"), b).bitwiseAND(F.lit(1))
                     for b in range(width - 1, -1, -1)])
    return (joined.withColumn("category_code", code)
            .withColumn("category_bits", bits.cast("array<int>")).drop("__idx"))


# --- imputation ------------------------------------------------------------------

def train_median(train: DataFrame, col: str) -> float | None:
    return exact_quantile(train, col, 0.5)


def most_frequent(train: DataFrame, col: str):
    """The most frequent non-null value; ties to the smallest by code point."""
    counts = train.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("__n"))
    row = counts.agg(F.min(F.struct((-F.col("__n")).alias("n"), F.col(col).alias("v"))).alias("m")).first()
    return None if row is None or row["m"] is None else row["m"]["v"]


def impute(rows: DataFrame, train: DataFrame,
           medians: Sequence[str] = NUMERIC_FEATURES, modes: Sequence[str] = CATEGORICAL_FEATURES,
           round_cols: Sequence[str] = ("employees",)) -> DataFrame:
    """Fill missing cells with train statistics and count the cells filled per row.

    Medians are exact with linear interpolation; integer columns are rounded
    half up.  The most frequent value is the exact text.
    """
    out = rows
    filled = F.lit(0)
    for c in medians:
        m = train_median(train, c)
        if m is not None and c in round_cols:
            m = float(int(m + 0.5)) if m >= 0 else -float(int(-m + 0.5))
        miss = _missing(c, rows)
        value = F.lit(m).cast(rows.schema[c].dataType)
        filled = filled + F.when(miss & F.lit(m is not None), 1).otherwise(0)
        out = out.withColumn(c, F.when(miss, value).otherwise(F.col(c)))
    for c in modes:
        m = most_frequent(train, c)
        miss = F.col(c).isNull() & F.lit(m is not None)
        filled = filled + F.when(miss, 1).otherwise(0)
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit(m).cast(rows.schema[c].dataType)))
    return out.withColumn("filled", filled.cast("int"))


# --- scaling ---------------------------------------------------------------------

def standard_scale(rows: DataFrame, train: DataFrame, cols: Sequence[str] = NUMERIC_FEATURES,
                   suffix: str = "_std") -> DataFrame:
    """(x − train mean) / train population deviation; 0 when the deviation is 0; missing stays NULL."""
    aggs = []
    for c in cols:
        v = F.when(~_missing(c, train), F.col(c).cast("double"))
        aggs += [F.avg(v).alias(f"__mean_{c}"), F.stddev_pop(v).alias(f"__sd_{c}")]
    stats = train.agg(*aggs).first()
    out = rows
    for c in cols:
        x = F.col(c).cast("double")
        mean, sd = stats[f"__mean_{c}"], stats[f"__sd_{c}"]
        scaled = F.lit(0.0) if sd == 0 else (x - F.lit(mean)) / F.lit(sd)
        if mean is None:
            scaled = F.lit(None).cast("double")
        out = out.withColumn(c + suffix, F.when(_missing(c, rows), F.lit(None).cast("double")).otherwise(scaled))
    return out


def minmax_scale(rows: DataFrame, train: DataFrame, cols: Sequence[str] = NUMERIC_FEATURES,
                 suffix: str = "_mm") -> DataFrame:
    """(x − train min) / (train max − train min); 0.5 when they are equal; no clipping."""
    aggs = []
    for c in cols:
        v = F.when(~_missing(c, train), F.col(c).cast("double"))
        aggs += [F.min(v).alias(f"__min_{c}"), F.max(v).alias(f"__max_{c}")]
    stats = train.agg(*aggs).first()
    out = rows
    for c in cols:
        x = F.col(c).cast("double")
        lo, hi = stats[f"__min_{c}"], stats[f"__max_{c}"]
        if lo is None:
            scaled = F.lit(None).cast("double")
        elif hi == lo:
            scaled = F.lit(0.5)
        else:
            scaled = (x - F.lit(lo)) / F.lit(hi - lo)
        out = out.withColumn(c + suffix, F.when(_missing(c, rows), F.lit(None).cast("double")).otherwise(scaled))
    return out


# --- the model-ready table -------------------------------------------------------

def prepare_features(rows: DataFrame, train: DataFrame) -> tuple[DataFrame, list[str]]:
    """id, split, signed, features: filled and standardised numbers, then indicators.

    Numbers are filled with the train median and standardised with the mean
    and population deviation of the filled train values.  category and
    segment become indicators over their train values (NULL is a value,
    sorted first).  Returns the table and the feature names in order.
    """
    filled = rows
    filled_train = train
    for c in NUMERIC_FEATURES:
        m = train_median(train, c)
        value = F.lit(m).cast("double")
        filled = filled.withColumn(c, F.when(_missing(c, rows), value).otherwise(F.col(c).cast("double")))
        filled_train = filled_train.withColumn(
            c, F.when(_missing(c, train), value).otherwise(F.col(c).cast("double")))
    scaled = standard_scale(filled, filled_train, NUMERIC_FEATURES, "_z")
    names = list(NUMERIC_FEATURES)
    encoded = scaled
    for c in CATEGORICAL_FEATURES:
        encoded = one_hot(encoded, train, c, f"__{c}_hot", keep_null=True)
        vocab = vocabulary(train, c, keep_null=True).orderBy("index").collect()
        names += [f"{c}={NULL_NAME if r['value'] is None else r['value']}" for r in vocab]
    numbers = F.array(*[F.coalesce(F.col(c + "_z"), F.lit(0.0)) for c in NUMERIC_FEATURES])
    features = F.concat(numbers, *[F.col(f"__{c}_hot").cast("array<double>") for c in CATEGORICAL_FEATURES])
    return encoded.select("id", "split", "signed", features.alias("features")), names


# --- profile ---------------------------------------------------------------------

_TYPE_NAMES = {T.LongType: "bigint", T.IntegerType: "int", T.DoubleType: "double",
               T.StringType: "string", T.TimestampType: "timestamp"}


def profile(df: DataFrame) -> DataFrame:
    """One row per column: type, row, NULL, NaN and distinct counts, numeric and text ranges.

    The distinct values are counted column by column, each reading only its
    own column: counted together, every row would be copied once per column
    and a task would hold all these copies.  Everything else is one plain pass.
    """
    aggs = [F.count(F.lit(1)).alias("__rows")]
    rows = spread(df)
    distinct_counts = []
    entries = []
    for f in df.schema.fields:
        c, t = f.name, f.dataType
        name = next((v for k, v in _TYPE_NAMES.items() if isinstance(t, k)), t.simpleString())
        col = F.col(c)
        aggs.append(F.sum(F.when(col.isNull(), 1).otherwise(0)).alias(f"__null_{c}"))
        distinct_counts.append(rows.select(col.alias("v")).where(F.col("v").isNotNull()).distinct().agg(
            F.count(F.lit(1)).alias("distinct_count")).select(F.lit(c).alias("column_name"), "distinct_count"))
        if isinstance(t, T.DoubleType):
            aggs.append(F.sum(F.when(F.isnan(col), 1).otherwise(0)).alias(f"__nan_{c}"))
            num = F.when(~F.isnan(col), col)
        else:
            aggs.append(F.lit(0).alias(f"__nan_{c}"))
            num = None
        if isinstance(t, (T.LongType, T.IntegerType)):
            num = col.cast("double")
        if isinstance(t, T.TimestampType):
            num = F.unix_micros(col) / F.lit(1e6)
        if num is not None:
            aggs += [F.min(num).alias(f"__minn_{c}"), F.max(num).alias(f"__maxn_{c}")]
        else:
            aggs += [F.lit(None).cast("double").alias(f"__minn_{c}"), F.lit(None).cast("double").alias(f"__maxn_{c}")]
        if isinstance(t, T.StringType):
            aggs += [F.min(col).alias(f"__mint_{c}"), F.max(col).alias(f"__maxt_{c}")]
        else:
            aggs += [F.lit(None).cast("string").alias(f"__mint_{c}"), F.lit(None).cast("string").alias(f"__maxt_{c}")]
        entries.append(F.struct(
            F.lit(c).alias("column_name"), F.lit(name).alias("data_type"),
            F.col("__rows").cast("long").alias("row_count"),
            F.col(f"__null_{c}").cast("long").alias("null_count"),
            F.col(f"__nan_{c}").cast("long").alias("nan_count"),
            F.col(f"__minn_{c}").cast("double").alias("min_num"),
            F.col(f"__maxn_{c}").cast("double").alias("max_num"),
            F.col(f"__mint_{c}").alias("min_text"), F.col(f"__maxt_{c}").alias("max_text")))
    stats = rows.agg(*aggs).select(F.explode(F.array(*entries)).alias("p")).select("p.*")
    return stats.join(reduce(DataFrame.union, distinct_counts), "column_name").select(
        "column_name", "data_type", "row_count", "null_count", "nan_count", "distinct_count", "min_num", "max_num",
        "min_text", "max_text")


PROSPECT_COLUMNS = [f.name for f in PROSPECTS.fields]
