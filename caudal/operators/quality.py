"""Data-quality counts and profiles of landed site rows.

Counting jobs shuffle only narrow projections: per-arrival flags are reduced by
``(run_id, _seq)`` first (landed copies count once), then summed per run, so no full
row crosses the network for a count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caudal.functions.contacts import (
    canonical_site_code,
    email_status,
    normalized_email,
    normalized_identification,
    normalized_municipality_code,
    normalized_place_name,
    phone_extension,
    dialable,
    phone_head_digits,
    phone_number,
)
from caudal.functions.text import WHITESPACE, has_non_ascii, is_blank_text, strip_whitespace
from caudal.operators.cleaning import all_null, arrivals, drop_blank_rows, q
from caudal.spec import CONTRACT_COLUMNS, DATA_COLUMNS, EXTRA_COLUMNS, KEY_COLUMN, REGISTRY, SiteSpec


def _unpivot(df: DataFrame, ids, cols, name="column_name", value="value") -> DataFrame:
    return df.unpivot(list(ids), [F.col(q(c)).alias(c) for c in cols], name, value)


def _positions(contract: DataFrame | None) -> DataFrame | None:
    if contract is None:
        return None
    return contract.select(F.col("column_name"), F.col("position").cast("int").alias("position"))


def arrival_flags(raw: DataFrame, flags: dict[str, Column]) -> DataFrame:
    """Integer flags per arrival: the maximum over landed copies (which are identical)."""
    narrow = raw.select("run_id", "_seq", *[c.cast("long").alias(n) for n, c in flags.items()])
    return narrow.groupBy("run_id", "_seq").agg(*[F.max(n).alias(n) for n in flags])


def run_null_counts(raw: DataFrame, spec: SiteSpec = REGISTRY) -> DataFrame:
    """Per run: arrivals, blank arrivals, null cells per data column and carried extras."""
    data = spec.data_columns(raw.columns)
    flags = {f"n_{c}": F.col(q(c)).isNull() for c in data}
    flags["blank"] = all_null(raw, data)
    per_arrival = arrival_flags(raw, flags)
    return per_arrival.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("arrivals"),
        F.sum("blank").alias("blank_rows"),
        *[F.sum(f"n_{c}").alias(f"n_{c}") for c in data],
    )


def carried_columns(raw: DataFrame, spec: SiteSpec = REGISTRY) -> list[str]:
    return spec.data_columns(raw.columns)


def count_null_cells(raw: DataFrame, contract: DataFrame | None = None, spec: SiteSpec = REGISTRY) -> DataFrame:
    """Per run and data column the run carries, null cells over all arrivals."""
    data = spec.data_columns(raw.columns)
    counts = run_null_counts(raw, spec)
    long = counts.select(
        "run_id", "arrivals",
        F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(f"n_{c}").alias("null_cells")) for c in data
        ])).alias("c"),
    ).select("run_id", "arrivals", "c.column_name", "c.null_cells")
    required = set(spec.required)
    carried = long.filter(
        F.col("column_name").isin(list(required)) | (F.col("null_cells") < F.col("arrivals"))
    )
    order = {c: i + 1 for i, c in enumerate(spec.required)}
    for i, c in enumerate([c for c in data if c not in order]):
        order[c] = len(spec.required) + i + 1
    position = F.create_map(*[x for c, p in order.items() for x in (F.lit(c), F.lit(p))])
    pos = _positions(contract)
    out = carried.withColumn("position", position[F.col("column_name")].cast("int"))
    if pos is not None:
        out = (
            out.join(F.broadcast(pos.withColumnRenamed("position", "_cp")), "column_name", "left")
            .withColumn("position", F.coalesce("_cp", "position"))
            .drop("_cp")
        )
    return out.select("run_id", "column_name", "position", F.col("null_cells").cast("long"))


def count_blank_rows(raw: DataFrame, spec: SiteSpec = REGISTRY) -> DataFrame:
    """Per run: arrivals, all-null arrivals and the rest."""
    data = spec.data_columns(raw.columns)
    per_arrival = arrival_flags(raw, {"blank": all_null(raw, data)})
    return per_arrival.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("arrivals"), F.sum("blank").alias("blank_rows")
    ).select(
        "run_id", "arrivals", F.col("blank_rows").cast("long"),
        (F.col("arrivals") - F.col("blank_rows")).alias("kept_rows"),
    )


def _nonblank_keys(raw: DataFrame, spec: SiteSpec) -> DataFrame:
    data = spec.data_columns(raw.columns)
    return arrivals(drop_blank_rows(raw, spec=spec).select("run_id", "_seq", F.col(q(spec.key)).alias("code")))


def count_duplicates(raw: DataFrame, spec: SiteSpec = REGISTRY) -> DataFrame:
    """Per run: non-blank arrivals, raw-code groups (nulls one group) and the surplus rows.

    A run with nothing but blank rows has zeros."""
    blank = all_null(raw, spec.data_columns(raw.columns)).alias("blank")
    keys = arrivals(raw.select("run_id", "_seq", F.col(q(spec.key)).alias("code"), blank))
    full = F.sum(F.when(~F.col("blank"), 1).otherwise(0))
    per_code = keys.groupBy("run_id", "code").agg(full.alias("n"))
    return per_code.groupBy("run_id").agg(
        F.sum("n").alias("rows"),
        F.count(F.when(F.col("n") > 0, 1)).alias("distinct_codes"),
        F.sum(F.when(F.col("code").isNull(), F.col("n")).otherwise(0)).alias("null_code_rows"),
    ).select(
        "run_id", F.col("rows").cast("long"), "distinct_codes",
        (F.col("rows") - F.col("distinct_codes")).cast("long").alias("duplicates"),
        F.col("null_code_rows").cast("long"),
    )


def run_counts(raw: DataFrame, spec: SiteSpec = REGISTRY) -> DataFrame:
    """Per run: arrivals, blank rows, null cells over carried columns, duplicates, clean rows."""
    data = spec.data_columns(raw.columns)
    counts = run_null_counts(raw, spec)
    required = set(spec.required)
    null_cells = sum(
        (F.col(f"n_{c}") if c in required else F.when(F.col(f"n_{c}") < F.col("arrivals"), F.col(f"n_{c}")).otherwise(0))
        for c in data
    )
    dups = count_duplicates(raw, spec)
    return counts.select("run_id", "arrivals", F.col("blank_rows").cast("long"), null_cells.cast("long").alias("null_cells")).join(
        dups.select("run_id", "distinct_codes", "duplicates"), "run_id", "left"
    ).select(
        "run_id", "arrivals", "blank_rows", "null_cells",
        F.coalesce("duplicates", F.lit(0)).alias("duplicates"),
        F.coalesce("distinct_codes", F.lit(0)).alias("clean_rows"),
    )


def transformation_log(raw: DataFrame, spec: SiteSpec = REGISTRY, counts: DataFrame | None = None) -> DataFrame:
    """Per run the ordered cleaning messages and their '; '-joined text (``counts``, when
    given, are the ``run_counts`` of ``raw``)."""
    counts = run_counts(raw, spec) if counts is None else counts
    msgs = [
        F.format_string("null cells: %d, blank rows dropped: %d", "null_cells", "blank_rows"),
        F.format_string("duplicates dropped: %d", "duplicates"),
    ]
    if spec.date and spec.date in raw.columns:
        msgs.append(F.lit(f"date column standardized: {spec.date}"))
    with_msgs = counts.select("run_id", F.array(*msgs).alias("messages"))
    return with_msgs.select(
        "run_id",
        F.posexplode("messages").alias("pos", "message"),
        F.array_join("messages", "; ").alias("log_text"),
    ).select("run_id", (F.col("pos") + 1).cast("int").alias("step"), "message", "log_text")


def run_report(
    raw: DataFrame, spec: SiteSpec = REGISTRY, rejected: DataFrame | None = None, counts: DataFrame | None = None
) -> DataFrame:
    """Per run the load figures: read, clean, inserted (raw plus clean), updated, rejected.

    Clean rows equal the raw-code groups of non-blank arrivals, since cleaning keeps
    one row per group; no row is scrubbed away. ``counts``, when given, are the
    ``run_counts`` of ``raw``.
    """
    counts = run_counts(raw, spec) if counts is None else counts
    return counts.select(
        "run_id",
        F.col("arrivals").alias("rows_read"),
        F.col("clean_rows").alias("rows_clean"),
        (F.col("arrivals") + F.col("clean_rows")).alias("rows_inserted"),
        F.lit(0).cast("long").alias("rows_updated"),
        F.lit(0).cast("long").alias("rows_rejected"),
    )


def column_profile(raw: DataFrame, spec: SiteSpec = REGISTRY) -> DataFrame:
    """Per run and data column: non-null, blank text, distinct values, longest value, non-ASCII."""
    data = spec.data_columns(raw.columns)
    long = _unpivot(arrivals(raw).select("run_id", *[F.col(q(c)).cast("string").alias(c) for c in data]), ["run_id"], data)
    return long.groupBy("run_id", "column_name").agg(
        F.count("value").alias("non_null"),
        F.count_if(is_blank_text("value")).alias("blank_text"),
        F.count_distinct("value").alias("distinct_values"),
        F.max(F.length("value")).cast("int").alias("max_chars"),
        F.count_if(has_non_ascii("value")).alias("non_ascii"),
    )


def feed_schema_drift(raw: DataFrame, contract: DataFrame, spec: SiteSpec = REGISTRY) -> DataFrame:
    """Per run and data column: carried (some non-null value), in the contract, and a status."""
    data = spec.data_columns(raw.columns)
    carried = raw.groupBy("run_id").agg(*[F.max(F.col(q(c)).isNotNull()).alias(c) for c in data])
    long = _unpivot(carried, ["run_id"], data, value="carried")
    names = F.broadcast(contract.select("column_name").distinct().withColumn("in_contract", F.lit(True)))
    return long.join(names, "column_name", "left").select(
        "run_id", "column_name", "carried",
        F.coalesce("in_contract", F.lit(False)).alias("in_contract"),
    ).withColumn(
        "status",
        F.when(F.col("carried") & ~F.col("in_contract"), "extra")
        .when(~F.col("carried") & F.col("in_contract"), "missing")
        .otherwise("ok"),
    )


NUMBER_LITERAL = r"\A[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"


def infer_column_types(raw: DataFrame, spec: SiteSpec = REGISTRY) -> DataFrame:
    """Per data column: 'bigint', 'double' or 'string', as a JSON feed reader would type it.

    Whole numbers beyond BIGINT stay text, unless nulls or fractions make the column 'double'
    anyway. Rows landed twice change no type, so they are not looked for."""
    data = spec.data_columns(raw.columns)
    cells = _unpivot(raw.select(*[F.col(q(c)).cast("string").alias(c) for c in data]), [], data)
    # Only number literals are cast: a cast that fails costs far more than the pattern.
    literal = cells.select("column_name", F.col("value").isNull().alias("missing"),
                           F.when(F.regexp_like("value", F.lit(NUMBER_LITERAL)), F.col("value")).alias("literal"))
    number = F.col("literal").try_cast("double")
    rated = literal.select(
        "column_name", "missing", F.when(~F.col("missing"), F.col("literal").isNotNull()).alias("number"),
        (number == F.floor(number)).alias("whole"), F.col("literal").try_cast("bigint").isNotNull().alias("fits"),
        (F.abs(number) < F.lit(9.223372036854775807e18)).alias("small"))
    types = rated.groupBy("column_name").agg(
        F.max("missing").alias("missing"), F.min("number").alias("numbers"), F.min(F.when(~F.col("missing"), F.coalesce("whole", F.lit(False)))).alias("whole"),
        F.min(F.when(~F.col("missing"), F.col("fits") | (F.col("whole") & F.col("small")))).alias("fits"))
    kind = (F.when(~F.coalesce("numbers", F.lit(False)), "string").when(F.col("missing") | ~F.col("whole"), "double")
            .when(F.col("fits"), "bigint").otherwise("string"))
    found = types.select("column_name", kind.alias("inferred_type"))
    # a table without rows has columns too
    names = raw.sparkSession.range(1).select(F.explode(F.array(*[F.lit(c) for c in data])).alias("column_name"))
    return names.join(F.broadcast(found), "column_name", "left").select("column_name", F.coalesce("inferred_type", F.lit("string")).alias("inferred_type"))


def long_value_report(raw: DataFrame, limit: int = 255, prefix_chars: int = 40, spec: SiteSpec = REGISTRY) -> DataFrame:
    """Arrival values longer than ``limit`` code points, which a fixed-width column would cut."""
    data = spec.data_columns(raw.columns)
    long_rows = raw.filter(F.greatest(*[F.coalesce(F.length(q(c)), F.lit(0)) for c in data]) > limit)
    cells = _unpivot(arrivals(long_rows).select("run_id", "_seq", *[F.col(q(c)).cast("string").alias(c) for c in data]), ["run_id", "_seq"], data)
    return cells.filter(F.length("value") > limit).select(
        "run_id", "_seq", "column_name",
        F.length("value").cast("int").alias("chars"),
        F.substring("value", 1, prefix_chars).alias("prefix"),
    )


def _conflicts(cols) -> Column:
    """Names of columns whose values differ within a group, null counting as a value."""
    flags = [
        F.when(
            (F.min(q(c)) != F.max(q(c))) | (F.count_if(F.col(q(c)).isNull()) > 0) & (F.count(q(c)) > 0),
            F.lit(c),
        )
        for c in cols
    ]
    return F.array_compact(F.array(*flags))


def duplicate_conflicts(raw: DataFrame, spec: SiteSpec = REGISTRY) -> DataFrame:
    """Raw site codes held by several arrivals of a run, and the columns that disagree."""
    data = spec.ordered_data_columns(raw.columns)
    rows = arrivals(drop_blank_rows(raw, spec=spec).filter(F.col(q(spec.key)).isNotNull()))
    grouped = rows.groupBy("run_id", spec.key).agg(
        F.count(F.lit(1)).alias("copies"), _conflicts(data).alias("conflicting_columns")
    ).filter(F.col("copies") >= 2)
    return grouped.select(
        "run_id", spec.key, "copies",
        (F.size("conflicting_columns") == 0).alias("identical"), "conflicting_columns",
    )


def published_key_conflicts(published: DataFrame, spec: SiteSpec = REGISTRY) -> DataFrame:
    """Site codes repeated in the published table: rows, distinct rows, differing columns."""
    cols = [c for c in spec.required if c in published.columns]
    distinct_rows = published.groupBy(*[q(c) for c in cols]).agg(F.count(F.lit(1)).alias("_n"))
    return distinct_rows.groupBy(spec.key).agg(
        F.sum("_n").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        _conflicts(cols).alias("conflicting_columns"),
    ).filter(F.col("rows") >= 2).select(spec.key, F.col("rows").cast("long"), "distinct_rows", "conflicting_columns")


def key_variant_groups(raw: DataFrame, spec: SiteSpec = REGISTRY) -> DataFrame:
    """Distinct raw codes of a run that share one canonical (digits, zero-padded) code."""
    keys = _nonblank_keys(raw, spec).withColumn("canonical_code", canonical_site_code("code"))
    forms = keys.filter(F.col("canonical_code").isNotNull()).groupBy("run_id", "canonical_code", "code").agg(
        F.count(F.lit(1)).alias("n")
    )
    return forms.groupBy("run_id", "canonical_code").agg(
        F.sort_array(F.collect_list("code")).alias("variants"),
        F.sum("n").alias("rows"),
        F.count(F.lit(1)).alias("_forms"),
    ).filter(F.col("_forms") >= 2).select("run_id", "canonical_code", "variants", F.col("rows").cast("long"))


# --- rejects ------------------------------------------------------------------------

def no_key_rule(spec: SiteSpec = REGISTRY):
    return ("no key", F.col(q(spec.key)).isNull())


def bad_email_rule(col: str = "email_sede"):
    c = F.col(q(col))
    return ("bad email", c.isNotNull() & ~F.regexp_like(c, F.lit(rf"\A[^{WHITESPACE}]+@[^{WHITESPACE}]+\z")))


def label_rejects(df: DataFrame, rules=()) -> DataFrame:
    """Add ``razon_rechazo``: the reason of the first rule that is true, else null.

    A rule that evaluates to null does not reject.
    """
    reasons = [F.when(cond, F.lit(reason)) for reason, cond in rules]
    return df.withColumn("razon_rechazo", F.coalesce(*reasons, F.lit(None).cast("string")))


def split_rejects(df: DataFrame, rules=()) -> tuple[DataFrame, DataFrame]:
    """Accepted rows (no rule true) and rejected rows with their reason."""
    labelled = label_rejects(df, rules)
    return (
        labelled.filter(F.col("razon_rechazo").isNull()).drop("razon_rechazo"),
        labelled.filter(F.col("razon_rechazo").isNotNull()),
    )


# --- contact and identity reports ----------------------------------------------------

def email_validity(raw: DataFrame, cols=("email_prestador", "email_sede")) -> DataFrame:
    """Per arrival and email column: status and the normalized address when valid."""
    cells = _unpivot(arrivals(raw.select("run_id", "_seq", *cols)), ["run_id", "_seq"], cols, value="raw_value")
    # Stripped text and status are projections of their own, so each runs once per cell.
    stripped = cells.withColumn("_stripped", strip_whitespace("raw_value"))
    rated = stripped.withColumn("status", email_status("raw_value", "_stripped"))
    return rated.select(
        "run_id", "_seq", "column_name", "raw_value", "status",
        normalized_email("raw_value", "_stripped", "status").alias("normalized"),
    )


def phone_normalization(raw: DataFrame, cols=("telefonoprestador", "t_lefonosede")) -> DataFrame:
    """Per arrival and phone column with a value: dialable number, extension and length."""
    cells = _unpivot(arrivals(raw.select("run_id", "_seq", *cols)), ["run_id", "_seq"], cols, value="raw_value")
    present = cells.filter(F.col("raw_value").isNotNull()).withColumn("_digits", phone_head_digits("raw_value"))
    out = present.select(
        "run_id", "_seq", "column_name", "raw_value",
        dialable("_digits").alias("number"),
        phone_extension("raw_value").alias("extension"),
    )
    return out.withColumn("digits", F.length("number").cast("int"))


def identification_forms(raw: DataFrame, spec: SiteSpec = REGISTRY) -> DataFrame:
    rows = arrivals(drop_blank_rows(raw, spec=spec).filter(F.col("numeroidentificacion").isNotNull()))
    return rows.select(
        "run_id", "_seq",
        F.upper(strip_whitespace("tipoid")).alias("tipoid"),
        normalized_identification("numeroidentificacion").alias("normalized_id"),
        F.col("numeroidentificacion").alias("raw_form"),
        strip_whitespace("codigoprestador").alias("provider_code"),
    )


def identification_normalization(raw: DataFrame, spec: SiteSpec = REGISTRY) -> DataFrame:
    """Per run, id type and normalized id: raw spellings, provider codes sharing it, rows."""
    forms = identification_forms(raw, spec)
    # One aggregation: the sets are partial-aggregated map-side, so the hot id of a
    # national network reaches the shuffle as a handful of distinct spellings.
    return forms.groupBy("run_id", "tipoid", "normalized_id").agg(
        F.array_sort(F.collect_set("raw_form")).alias("raw_forms"),
        F.array_sort(F.collect_set("provider_code")).alias("provider_codes"),
        F.count(F.lit(1)).alias("rows"),
    )


def municipality_code_normalization(raw: DataFrame, spec: SiteSpec = REGISTRY) -> DataFrame:
    """Per run and restored five-digit site municipality code: raw spellings, names, rows."""
    rows = arrivals(drop_blank_rows(raw, spec=spec).select("run_id", "_seq", "municipiosede", "municipiosededesc"))
    cells = rows.select(
        "run_id",
        normalized_municipality_code("municipiosede").alias("municipio_code"),
        F.col("municipiosede").alias("raw_form"),
        normalized_place_name("municipiosededesc").alias("name"),
    )
    per_form = cells.groupBy("run_id", "municipio_code", "raw_form", "name").agg(F.count(F.lit(1)).alias("n"))
    return per_form.groupBy("run_id", "municipio_code").agg(
        F.array_sort(F.array_distinct(F.collect_list("raw_form"))).alias("raw_forms"),
        F.array_sort(F.array_distinct(F.collect_list("name"))).alias("names"),
        F.sum("n").cast("long").alias("rows"),
    )


def contact_reuse(raw: DataFrame, min_providers: int = 2, min_phone_digits: int = 7, spec: SiteSpec = REGISTRY) -> DataFrame:
    """Per run: normalized emails and dialable phone numbers that several provider codes
    share, with how many providers, sites and rows use each; placeholders such as a
    switchboard number or a generic address show up here before they link entities.

    One aggregation on (run, kind, value); its distinct counts are reduced map-side, so a
    placeholder used by a third of all rows reaches the shuffle as its distinct codes.
    """
    rows = arrivals(drop_blank_rows(raw, spec=spec))
    emails, phones = ("email_prestador", "email_sede"), ("telefonoprestador", "t_lefonosede")
    # Each normalized value is its own projection, so every rule runs once per cell.
    normalized = rows.select(
        "run_id",
        strip_whitespace("codigoprestador").alias("_provider"),
        strip_whitespace(spec.key).alias("_site"),
        *[normalized_email(c).alias(f"_e{i}") for i, c in enumerate(emails)],
        *[phone_head_digits(c).alias(f"_d{i}") for i, c in enumerate(phones)],
    ).select("*", *[dialable(f"_d{i}").alias(f"_p{i}") for i in range(len(phones))])
    values = [F.struct(F.lit("email").alias("kind"), F.col(f"_e{i}").alias("value")) for i in range(len(emails))]
    values += [
        F.struct(F.lit("phone").alias("kind"), F.when(F.length(f"_p{i}") >= min_phone_digits, F.col(f"_p{i}")).alias("value"))
        for i in range(len(phones))
    ]
    cells = normalized.select("run_id", "_provider", "_site", F.explode(F.array(*values)).alias("c"))
    used = cells.filter(F.col("c.value").isNotNull() & F.col("_provider").isNotNull() & (F.col("_provider") != ""))
    return (
        used.groupBy("run_id", F.col("c.kind").alias("contact_kind"), F.col("c.value").alias("contact_value"))
        .agg(
            F.countDistinct("_provider").alias("providers"),
            F.countDistinct("_site").alias("sites"),
            F.count(F.lit(1)).alias("rows"),
        )
        .filter(F.col("providers") >= min_providers)
    )


def department_code_conflicts(raw: DataFrame, spec: SiteSpec = REGISTRY) -> DataFrame:
    """Per run, department prefix (the first two digits of the restored municipality
    code) and department name: the non-blank site rows naming it, their share of the
    prefix, and whether it is the prefix's usual name (most rows, then smallest name).
    Prefixes with one name are left out; the rest point at a wrong code or name.

    Two aggregations and a join of per-prefix figures, each a handful of rows per run.
    """
    rows = arrivals(drop_blank_rows(raw, spec=spec).select("run_id", "_seq", "municipiosede", "departamentodededesc"))
    coded = rows.select(
        "run_id",
        F.substring(normalized_municipality_code("municipiosede"), 1, 2).alias("department_prefix"),
        normalized_place_name("departamentodededesc").alias("department_name"),
    ).filter(F.col("department_prefix").isNotNull() & F.col("department_name").isNotNull())
    per_name = coded.groupBy("run_id", "department_prefix", "department_name").agg(F.count(F.lit(1)).alias("rows"))
    per_prefix = per_name.groupBy("run_id", "department_prefix").agg(
        F.sum("rows").alias("_total"),
        F.count(F.lit(1)).alias("_names"),
        F.min(F.struct((-F.col("rows")).alias("_neg_rows"), F.col("department_name"))).alias("_top"),
    )
    return (
        per_name.join(per_prefix.filter(F.col("_names") > 1), ["run_id", "department_prefix"])
        .select(
            "run_id", "department_prefix", "department_name", "rows",
            (F.col("rows") / F.col("_total")).alias("share"),
            (F.col("department_name") == F.col("_top.department_name")).alias("usual_name"),
        )
    )
