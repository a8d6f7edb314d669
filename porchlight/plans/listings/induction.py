"""Infers the position of each field in the reports, and proposes a new layout after the site changes.

For every entry, the position of the value beside or below each caption is counted. Counts from the most recent
days describe the current site, and earlier counts are the baseline for the configured layout. Captions are
compared by their ``key``, which ignores case and punctuation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_size,
    coalesce,
    col,
    count,
    datediff,
    desc,
    flatten,
    get,
    inline,
    least,
    struct,
    substring,
    transform,
    when,
)

from porchlight.functions.arrays import bind, typed_literal
from porchlight.functions.dates import utc_date
from porchlight.functions.text import slugify, strip_ws, substitute, value_shape
from porchlight.operators.columns import union_by_name
from porchlight.operators.ordering import top_k_per_group
from porchlight.plans.listings.pages import listing_explode
from porchlight.site import LAYOUT, ReportLayout
from porchlight.workspace import materialize, materialize_with_metrics

# A caption on no more than this share of a period's entries is reported as rare, and does not change the layout.
RARE_SHARE = 0.005
# A caption counts as rising if its share has grown by at least this amount and this factor.
MIN_GAIN = 0.05
RISE_FACTOR = 2
# Minimum overlap of value shape distributions for a rising caption to count as a rename of a declining one.
MIN_OVERLAP = 0.6

_POSITION_KEY = ["recent", "caption", "table_idx", "cell_idx"]


def infer_layout(
    pages: DataFrame, recent_days: int = 3, layout: ReportLayout = LAYOUT
) -> DataFrame:
    """Return one row per caption in the recent entries, with its field, inferred position and ``status``.

    A field's caption is ``unchanged`` or has ``moved``. It is ``renamed`` if another caption with similar values
    is replacing it; while the site serves both, the field has a row for each. A field without any caption is
    ``missing``. An unmapped caption is ``new``, or ``unused`` if seen earlier, and ``field`` suggests a name for it.
    Any caption on very few entries is ``rare``: it may be a stray cell, or the start or the end of a rollout.
    ``share`` is the fraction of recent entries with the caption at that position, and ``filled_share`` the fraction
    of those that have a value there.
    """
    position_counts, n_entries = materialize_with_metrics(
        _count_caption_positions(pages, recent_days, layout),
        recent=F.sum(when(col("caption").isNull() & col("recent"), col("n"))),
        earlier=F.sum(when(col("caption").isNull() & ~col("recent"), col("n"))),
    )
    positions = materialize(
        _most_common_positions(
            position_counts, n_entries["recent"], n_entries["earlier"]
        )
    )
    baseline = positions.filter("NOT recent AND share > 0.5")
    fields = materialize(
        _assign_caption_keys(_configured_fields(pages.sparkSession, layout), baseline)
    )
    renamed = fields.join(
        _detect_renames(fields, positions, position_counts), "key"
    ).withColumn("key", col("new_key"))
    captions = union_by_name(fields, renamed).join(
        positions.filter("recent"), "key", "full"
    )

    has_moved = (col("table_idx") != col("configured_table")) | (
        col("cell_idx") != col("configured_cell")
    )
    status = (
        when(col("share") <= RARE_SHARE, "rare")
        .when(
            col("field").isNull(),
            when(col("share") - col("gain") > RARE_SHARE, "unused").otherwise("new"),
        )
        .when(col("caption").isNull(), "missing")
        .when(col("new_key").isNotNull(), "renamed")
        .when(has_moved, "moved")
        .otherwise("unchanged")
    )
    field_window = Window.partitionBy("field", when(col("field").isNull(), col("key")))
    proposal = (
        captions.withColumn("n_captions", count("caption").over(field_window))
        .filter("caption IS NOT NULL OR n_captions = 0")
        .select(
            coalesce("field", "key").alias("field"),
            status.alias("status"),
            *[
                "caption",
                "table_idx",
                "cell_idx",
                "configured_table",
                "configured_cell",
            ],
            *["n_entries", "share", "filled_share", "usual_shape"],
        )
    )
    return (
        proposal if n_entries["recent"] or n_entries["earlier"] else proposal.limit(0)
    )


def apply_layout_proposal(
    proposal: DataFrame, layout: ReportLayout = LAYOUT
) -> ReportLayout:
    """Return ``layout`` with each field at its most common proposed position and renamed captions as aliases."""
    matched_rows = (
        proposal.filter(col("status").isin("unchanged", "moved", "renamed"))
        .orderBy("share")
        .collect()
    )
    aliases = {
        row.field: row.caption.removesuffix(":")
        for row in matched_rows
        if row.status == "renamed"
    }
    return layout.moved(
        {row.field: (row.table_idx, row.cell_idx) for row in matched_rows}
    ).also_labelled(aliases)


def _count_caption_positions(
    pages: DataFrame, recent_days: int, layout: ReportLayout
) -> DataFrame:
    """Count values by period, caption, position and shape. Rows with a null caption count the entries."""
    grid = transform(
        "entry.tables.cell_texts", lambda cells: transform(cells, strip_ws)
    )
    observations = bind(
        grid, lambda texts: _captioned_values(texts, col("offset"), layout)
    )
    age_days = datediff(
        pages.select(utc_date(F.max("fetched_at"))).scalar(), utc_date("fetched_at")
    )
    return (
        listing_explode(pages, ["cell_texts"], layout)
        .withColumn("recent", age_days < recent_days)
        .select("recent", inline(array_append(observations, None)))
        .groupBy(*_POSITION_KEY, value_shape(col("value")).alias("shape"))
        .agg(count("*").alias("n"))
    )


def _captioned_values(grid: Column, offset: Column, layout: ReportLayout) -> Column:
    """Return an entry's values with their captions and positions.

    If a table's first cell ends in a colon, its captions and values alternate. Other multi-cell tables are read
    in pairs: a row of headers, then a row of values.
    """

    def has_inline_captions(cells: Column) -> Column:
        return get(cells, 0).endswith(":")

    def read_table(cells: Column, table_idx: Column, roles: Column) -> Column:
        base_idx = when(
            table_idx >= layout.header_rows[0].table + offset, table_idx - offset
        ).otherwise(table_idx)

        def read_cell(value: Column, cell_idx: Column) -> Column:
            left = when(cell_idx % 2 == 1, get(cells, cell_idx - 1))
            above = get(get(grid, table_idx - 1), cell_idx)
            caption = when(has_inline_captions(cells), left).when(
                substring(roles, table_idx + 1, 1) == "v", above
            )
            return struct(
                caption.alias("caption"),
                base_idx.alias("table_idx"),
                cell_idx.alias("cell_idx"),
                value.alias("value"),
            )

        return F.filter(
            transform(cells, read_cell),
            lambda observation: observation["caption"] != "",
        )

    row_flags = transform(
        grid,
        lambda cells: when(
            (array_size(cells) > 1) & ~has_inline_captions(cells), "r"
        ).otherwise("-"),
    )
    table_roles = substitute(array_join(row_flags, ""), "rr", "hv")
    by_table = bind(
        table_roles,
        lambda roles: transform(grid, lambda cells, idx: read_table(cells, idx, roles)),
    )
    return flatten(by_table)


def _most_common_positions(
    position_counts: DataFrame, n_recent: int | None, n_earlier: int | None
) -> DataFrame:
    """Return each caption's most common position per period, and its ``gain``: recent share minus earlier share."""
    n, is_filled = col("n"), col("shape") != ""
    position_stats = (
        position_counts.groupBy(_POSITION_KEY)
        .agg(
            F.sum(n).alias("n_entries"),
            (F.sum(n) / when(col("recent"), n_recent).otherwise(n_earlier)).alias(
                "share"
            ),
            (F.sum(when(is_filled, n).otherwise(0)) / F.sum(n)).alias("filled_share"),
            F.min(when(is_filled, struct(-n, "shape")))["shape"].alias("usual_shape"),
        )
        .withColumn("key", slugify(col("caption")))
        .filter(col("key") != "")
    )
    # An enclosing table repeats the captions of its nested tables; the innermost has the highest index.
    top_positions = top_k_per_group(
        position_stats,
        ["recent", "key"],
        [desc("n_entries"), desc("table_idx"), "cell_idx"],
        1,
    )
    gain = F.sum(when(col("recent"), col("share")).otherwise(-col("share"))).over(
        Window.partitionBy("key")
    )
    return top_positions.drop("place").withColumn("gain", gain)


def _configured_fields(spark: SparkSession, layout: ReportLayout) -> DataFrame:
    """Return one row per layout field. Box fields are matched by label alone and have no configured position."""
    fields = [
        *(
            {
                "field": field.name,
                "label": field.label,
                "configured_table": row.table + 1,
                "configured_cell": cell_idx,
            }
            for row in layout.header_rows
            for cell_idx, field in enumerate(row.fields)
        ),
        *(
            {"field": f.name, "configured_table": f.table, "configured_cell": f.cell}
            for f in layout.cell_fields
        ),
        *({"field": field.name, "label": field.label} for field in layout.box_fields),
    ]
    schema = "array<struct<field: string, label: string, configured_table: int, configured_cell: int>>"
    return spark.range(1, numPartitions=1).select(inline(typed_literal(fields, schema)))


def _assign_caption_keys(fields: DataFrame, baseline: DataFrame) -> DataFrame:
    """Assign each field a caption ``key`` from its label, falling back to a baseline match by name, then position."""
    by_name = baseline.select(col("key").alias("field"), col("key").alias("named"))
    by_position = baseline.select("table_idx", "cell_idx", "key").toDF(
        "configured_table", "configured_cell", "placed"
    )
    unmatched = by_position.join(
        fields.select(col("field").alias("placed")), "placed", "anti"
    )
    return (
        fields.join(by_name, "field", "left")
        .join(unmatched, ["configured_table", "configured_cell"], "left")
        .withColumn("key", coalesce(slugify(col("label")), "named", "placed", "field"))
        .select("field", "key", "configured_table", "configured_cell")
    )


def _detect_renames(
    fields: DataFrame, positions: DataFrame, position_counts: DataFrame
) -> DataFrame:
    """Match a field's declining ``key`` to a rising ``new_key`` that is replacing it and has similar value shapes."""
    old, new = col("old"), col("new")
    profiles = position_counts.join(positions, _POSITION_KEY).withColumn(
        "weight", col("n") / col("n_entries")
    )
    declining = profiles.filter("NOT recent AND gain < 0").join(fields, "key", "semi")
    rising = profiles.filter(
        col("recent") & (col("share") >= RISE_FACTOR * (col("share") - col("gain")))
    )

    def prepare_join_side(captions: DataFrame, name: str) -> DataFrame:
        caption = struct("key", "table_idx", "cell_idx", "gain").alias(name)
        return captions.select("shape", caption, col("weight").alias(f"{name}_weight"))

    candidates = (
        prepare_join_side(declining, "old")
        .join(prepare_join_side(rising.join(fields, "key", "anti"), "new"), "shape")
        .filter((new["gain"] >= MIN_GAIN) & (-old["gain"] >= new["gain"] / 2))
        .groupBy("old", "new")
        .agg(F.sum(least("old_weight", "new_weight")).alias("overlap"))
        .filter(col("overlap") >= MIN_OVERLAP)
    )
    distances = (F.abs(new[index] - old[index]) for index in ("table_idx", "cell_idx"))
    order_by = [*distances, desc("overlap"), "old", "new"]
    best_matches = top_k_per_group(
        top_k_per_group(candidates, ["old"], order_by, 1), ["new"], order_by, 1
    )
    return best_matches.select("old.key", col("new.key").alias("new_key"))
