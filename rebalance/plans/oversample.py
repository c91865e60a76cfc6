"""The oversampling job: a table in, the same table with synthetic minority rows out.

Steps, each a lazy DataFrame (only one-row summaries reach the driver):

1. prepare: label first, features as double (``prepare``);
2. count and gate: minority p, rest n per group; oversample only where
   n > 0 and p / n < ``max_ratio``;
3. occurrences: usable minority rows with stable keys, materialised once;
4. seeds: all occurrences, or a repeatable sample of them;
5. neighbours: exact k nearest usable occurrences (``neighbors.knn``);
6. pick: one neighbour per seed (or per synthetic row);
7. rounds: each seed makes r rows under the count policy;
8. interpolate: ``x + g (n - x)`` with one gap per row, or the walking gap;
9. union with the prepared rows.

Options follow the original method's defaults where it has them:
label ``IS_TARGET``, minority 1, k = 3, fraction 1.0 and gate 0.3.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rebalance.functions.draws import uniform, uniform_int
from rebalance.functions.vectors import column, interpolate_array, interpolate_scalars, is_finite
from rebalance.operators import neighbors as nb
from rebalance.operators.balance import DEFAULT_MAX_RATIO, gate_open
from rebalance.operators.groups import join_groups
from rebalance.operators.prepare import (
    COPY,
    GROUP,
    ID,
    VEC,
    TableSpec,
    is_minority,
    occurrences,
    prepare,
    raw_minority,
    to_double,
    usable_condition,
)
from rebalance.operators.synthesis import (
    COUNT_POLICIES,
    GAP_POLICIES,
    NEIGHBOR_POLICIES,
    ROUND_CHUNK,
    ROWS_PER_TASK,
    expand_rounds,
    rows_per_seed,
    seed_sample,
    walk_gaps,
)
from rebalance.session import materialize


class OversampleError(ValueError):
    """The input cannot be oversampled as asked."""


@dataclass(frozen=True)
class Options:
    """How to oversample. See the module docstring for the steps."""

    k: int = 3
    fraction: float = 1.0
    max_ratio: float = DEFAULT_MAX_RATIO
    count: str = "exact"
    gap: str = "independent"
    neighbor: str = "per_seed"
    on_invalid: str = "error"
    seed: int = 1
    provenance: bool = False
    # "error": a group whose gate opens with fewer than two usable rows fails;
    # "skip": it gains no rows.
    too_few: str = "error"
    tile_rows: int = nb.DEFAULT_TILE_ROWS

    def check(self) -> Options:
        if self.k < 1:
            raise OversampleError("k must be at least 1")
        if not 0.0 <= self.fraction <= 1.0:
            raise OversampleError("fraction must lie in [0, 1]")
        if self.count not in COUNT_POLICIES:
            raise OversampleError(f"count must be one of {COUNT_POLICIES}")
        if self.gap not in GAP_POLICIES:
            raise OversampleError(f"gap must be one of {GAP_POLICIES}")
        if self.neighbor not in NEIGHBOR_POLICIES:
            raise OversampleError(f"neighbor must be one of {NEIGHBOR_POLICIES}")
        if self.on_invalid not in ("error", "skip"):
            raise OversampleError("on_invalid must be 'error' or 'skip'")
        if self.too_few not in ("error", "skip"):
            raise OversampleError("too_few must be 'error' or 'skip'")
        return self


class Oversampler:
    """One oversampling run over ``df``; every stage is available as a table.

    ``group_cols`` oversample each group of rows separately; their values are
    copied onto the group's synthetic rows. ``spec.keep`` columns and the id
    column are carried on input rows and are null on synthetic ones.
    """

    def __init__(
        self,
        df: DataFrame,
        spec: TableSpec,
        options: Options | None = None,
        group_cols: tuple[str, ...] = (),
    ):
        self.spark = df.sparkSession
        self.options = (options or Options()).check()
        self.group_cols = tuple(group_cols)
        keep = tuple(c for c in spec.keep if c not in self.group_cols)
        self.spec = replace(spec, keep=self.group_cols + keep).resolve(df)
        self._input = df

    def variant(self, **options) -> Oversampler:
        """Another run over the same rows with other ``k``, ``fraction``, ``count``, ``gap``, ``neighbor`` or ``seed``.

        It reuses this run's counts and occurrences. If this run uses every occurrence as a seed and finds at least as
        many neighbours, it reuses the neighbour search too.
        """
        fixed = set(options) - {"k", "fraction", "count", "gap", "neighbor", "seed"}
        if fixed:
            raise OversampleError(f"a variant cannot change {', '.join(sorted(fixed))}")
        other = Oversampler(self._input, self.spec, replace(self.options, **options), self.group_cols)
        for stage in ("prepared", "vector_size", "label_counts", "n_groups", "minority", "groups", "summary", "active_groups", "occurrences"):
            other.__dict__[stage] = getattr(self, stage)
        if self.options.fraction == 1.0 and other.options.k <= self.options.k:
            other.__dict__["neighbors"] = self.neighbors.filter(F.col("rank") <= other.options.k)
        return other

    # -- 1. prepare -------------------------------------------------------

    @cached_property
    def prepared(self) -> DataFrame:
        """Every input row: group and keep columns, id, label, features (double)."""
        return prepare(self._input, self.spec)

    def _group_key(self) -> Column:
        if not self.group_cols:
            return F.lit(0).cast("bigint")
        return F.xxhash64(*[column(c) for c in self.group_cols])

    @cached_property
    def vector_size(self) -> int | None:
        """Length of the feature array: as the table's description says, or the longest among minority rows."""
        if self.spec.vector_col is None or self.spec.vector_size is not None:
            return self.spec.vector_size
        row = self.minority.agg(F.max(F.size(column(self.spec.vector_col)))).first()
        return int(row[0] or 0)

    # -- 2. count and gate ------------------------------------------------

    @cached_property
    def label_counts(self) -> DataFrame:
        """Per group: p, n and the gate, computed once. Reads only the label and group columns."""
        spec, o = self.spec, self.options
        keyed = self._input.select(
            self._group_key().alias(GROUP), to_double(self._input, spec.label_col).alias(spec.label_col),
            *[column(c) for c in self.group_cols],
        )
        first_vals = [F.first(column(c), ignorenulls=False).alias(c) for c in self.group_cols]
        counts = keyed.groupBy(GROUP).agg(
            F.count_if(is_minority(spec)).alias("p"), F.count(F.lit(1)).alias("total"), *first_vals
        )
        counts = counts.withColumn("n", F.col("total") - F.col("p"))
        return materialize(counts.withColumn("open", gate_open(F.col("p"), F.col("n"), o.max_ratio)))

    @cached_property
    def n_groups(self) -> int:
        return self.label_counts.count() if self.group_cols else 1

    @cached_property
    def minority(self) -> DataFrame:
        """Prepared minority rows of groups whose gate is open, with ``_g``; materialised.

        The label test on the raw column reaches the Parquet reader as a
        pushed filter; only these rows are read for the neighbour search.
        """
        spec = self.spec
        raw = raw_minority(self._input, spec)
        source = self._input.filter(raw) if raw is not None else self._input
        keyed = prepare(source, spec).withColumn(GROUP, self._group_key()).filter(is_minority(spec))
        opened = self.label_counts.filter("open").select(GROUP)
        return materialize(join_groups(keyed, opened, GROUP, self.n_groups, "left_semi"))

    @cached_property
    def groups(self) -> DataFrame:
        """Per group: p, n, usable, unusable and the gate. Small; materialised."""
        counts = self.label_counts
        if not counts.filter("open").limit(1).count():
            return counts.withColumn("usable", F.lit(0).cast("bigint")).withColumn("unusable", F.lit(0).cast("bigint"))
        ok = usable_condition(self.spec, self.vector_size)
        usable = self.minority.groupBy(GROUP).agg(F.count_if(ok).alias("usable"))
        joined = join_groups(counts, usable, GROUP, self.n_groups, "left").fillna(0, ["usable"])
        return materialize(joined.withColumn("unusable", F.when(F.col("open"), F.col("p") - F.col("usable")).otherwise(0)))

    @cached_property
    def summary(self) -> dict:
        """One row over all groups, for the decisions the driver has to make."""
        row = self.groups.agg(
            F.count_if("open").alias("open_groups"),
            F.count_if(F.col("open") & (F.col("unusable") > 0)).alias("open_with_unusable"),
            F.count_if(F.col("open") & (F.col("usable") < 2)).alias("open_too_few"),
            F.sum("p").alias("p"),
            F.sum("n").alias("n"),
            F.sum("usable").alias("usable"),
            F.sum(F.when(F.col("open"), F.col("n") - F.col("p"))).alias("missing"),
            F.max(F.when(F.col("open") & (F.col("p") > 0), F.ceil((F.col("n") - F.col("p")) / F.col("p")))).alias("max_factor"),
        ).first()
        return row.asDict()

    @cached_property
    def active_groups(self) -> DataFrame:
        """Groups that are oversampled, after the checks of ``on_invalid`` and ``too_few``."""
        s, o = self.summary, self.options
        if s["open_groups"] and o.on_invalid == "error" and s["open_with_unusable"]:
            raise OversampleError(self._invalid_message())
        if s["open_groups"] and o.too_few == "error" and s["open_too_few"]:
            raise OversampleError("the gate is open but fewer than two usable minority rows exist")
        live = F.col("open") & (F.col("usable") >= 2)
        return self.groups.filter(live)

    def _invalid_message(self) -> str:
        """Which features are missing or non-finite in how many minority rows."""
        names = self.spec.feature_names
        if self.spec.vector_col is not None:
            bad = [F.count_if(~usable_condition(self.spec, self.vector_size)).alias(names[0])]
        else:
            bad = [F.count_if(~is_finite(column(c))).alias(c) for c in names]
        row = self.minority.agg(F.count_if(~usable_condition(self.spec, self.vector_size)).alias("_rows"), *bad).first()
        detail = ", ".join(f"{c} ({row[c]})" for c in names if row[c])
        return (
            f"{row['_rows']} minority rows have missing or non-finite features: {detail}; "
            "pass on_invalid='skip' to leave them out of the neighbour search"
        )

    @property
    def gate_is_open(self) -> bool:
        return bool(self.summary["open_groups"])

    # -- 3. occurrences ---------------------------------------------------

    @cached_property
    def occurrences(self) -> DataFrame:
        """Usable minority rows of oversampled groups: ``_g, _id, _copy, _v``."""
        usable = self.minority.filter(usable_condition(self.spec, self.vector_size))
        usable = join_groups(usable, self.active_groups.select(GROUP), GROUP, self.n_groups, "left_semi")
        occ = occurrences(usable, self.spec, F.col(GROUP))
        return materialize(occ)

    # -- 4. seeds ---------------------------------------------------------

    @cached_property
    def seeds(self) -> DataFrame:
        o = self.options
        return seed_sample(self.occurrences, o.fraction, o.seed)

    @cached_property
    def seed_counts(self) -> DataFrame:
        """Per group: p, n, usable, s (number of seeds) and k_eff."""
        s = self.seeds.groupBy(GROUP).agg(F.count(F.lit(1)).alias("s"))
        g = join_groups(self.active_groups, s, GROUP, self.n_groups, "left").fillna(0, ["s"])
        return g.withColumn("k_eff", F.least(F.lit(self.options.k), F.col("usable") - 1).cast("int"))

    # -- 5. neighbours ----------------------------------------------------

    @cached_property
    def neighbors(self) -> DataFrame:
        """``_g, s_id, s_copy, rank, n_id, n_copy, _dist`` for every seed."""
        pts = self.occurrences
        if self.options.fraction < 1.0:
            flagged = self.seeds.select(GROUP, ID, COPY).withColumn("_seed", F.lit(True))
            pts = pts.join(flagged, [GROUP, ID, COPY], "left").fillna(False, ["_seed"])
        size = self.vector_size if self.spec.vector_col is not None else len(self.spec.feature_names)
        # The search materialises its own result.
        return nb.knn(pts, self.options.k, self.options.tile_rows, size=size)

    # -- 6. pick ----------------------------------------------------------

    def _pick_rank(self, *keys: str) -> Column:
        return 1 + uniform_int(self.options.seed, "pick", F.col("k_eff"), GROUP, *keys)

    @cached_property
    def picks(self) -> DataFrame:
        """One neighbour per seed, drawn uniformly from its k nearest."""
        ke = self.seed_counts.select(GROUP, "k_eff")
        cand = join_groups(self.neighbors, ke, GROUP, self.n_groups)
        return cand.filter(F.col("rank") == self._pick_rank("s_id", "s_copy")).drop("k_eff")

    # -- 7. rounds --------------------------------------------------------

    @cached_property
    def seed_rows(self) -> DataFrame:
        """Each seed with ``_r``, its number of synthetic rows."""
        seeds = self.seeds.select(GROUP, ID, COPY)
        return rows_per_seed(seeds, self.seed_counts, self.options.count, self.options.seed, self.n_groups)

    def _expand(self, found: DataFrame) -> DataFrame:
        """One row per synthetic row from ``found``, the seeds' picks or all their neighbours.

        What a row needs joins its seed first: there are far more synthetic rows than seeds, and they are never shuffled.
        """
        seed = [GROUP, "s_id", "s_copy"]
        per_row = self.options.neighbor == "per_row"
        if per_row:
            fields = [c for c in found.columns if c not in (*seed, "_x")]
            ends = [F.first("_x").alias("_x")] if "_x" in found.columns else []
            near = F.sort_array(F.collect_list(F.struct("rank", *(c for c in fields if c != "rank")))).alias("_near")  # at most k
            found = join_groups(found.groupBy(*seed).agg(near, *ends), self.seed_counts.select(GROUP, "k_eff"), GROUP, self.n_groups)
        # Few seeds make many rows, so tasks are dealt out by the rows that they make and not by the size of what they read.
        # Rows of several groups are often written by group, where each task adds a file to every group: fewer tasks suit them.
        if not self.group_cols:
            found = found.repartition(self._making_tasks, *seed)
        per_seed = self.seed_rows.select(GROUP, F.col(ID).alias("s_id"), F.col(COPY).alias("s_copy"), "_r")
        keyed = per_seed.join(found, seed).withColumnRenamed("s_id", ID).withColumnRenamed("s_copy", COPY)
        rows = expand_rounds(keyed, self._making_tasks if self._max_rounds > ROUND_CHUNK else 0).withColumnRenamed(ID, "s_id").withColumnRenamed(COPY, "s_copy")
        if not per_row:
            return rows
        rows = rows.withColumn("_pick", F.element_at("_near", self._pick_rank("s_id", "s_copy", "round")))
        return rows.select(*(c for c in rows.columns if c not in ("_near", "_pick", "k_eff")), *(F.col("_pick")[c].alias(c) for c in fields))

    @cached_property
    def _found(self) -> DataFrame:
        return self.picks if self.options.neighbor == "per_seed" else self.neighbors

    @cached_property
    def rounds(self) -> DataFrame:
        """One row per synthetic row: seed, neighbour and round, with distances."""
        return self._expand(self._found)

    @cached_property
    def _making_tasks(self) -> int:
        """Tasks that make the synthetic rows, for about :data:`ROWS_PER_TASK` each."""
        return 1 + int(self.summary["missing"] or 0) // ROWS_PER_TASK

    @cached_property
    def _max_rounds(self) -> int:
        s, o = self.summary, self.options
        if not s["open_groups"]:
            return 0
        if o.count == "exact":
            per_seed = F.when(F.col("s") > 0, F.ceil((F.col("n") - F.col("p")) / F.col("s")))
            return int(self.seed_counts.agg(F.max(per_seed)).first()[0] or 0)
        return int(s["max_factor"] or 0) + (1 if o.count == "inclusive" else 0)

    # -- 8. interpolate ---------------------------------------------------

    @cached_property
    def points(self) -> DataFrame:
        """Synthetic rows with provenance: seed, neighbour, round, gap, ``_x``, ``_n``, ``_p``."""
        o = self.options
        vecs = self.occurrences.select(GROUP, ID, COPY, VEC)
        rows = self._expand(self._found.join(
            vecs.select(GROUP, F.col(ID).alias("s_id"), F.col(COPY).alias("s_copy"), F.col(VEC).alias("_x")),
            [GROUP, "s_id", "s_copy"],
        ).join(
            vecs.select(GROUP, F.col(ID).alias("n_id"), F.col(COPY).alias("n_copy"), F.col(VEC).alias("_n")),
            [GROUP, "n_id", "n_copy"],
        ))
        if o.gap == "independent":
            rows = rows.withColumn("gap", uniform(o.seed, "gap", GROUP, "s_id", "s_copy", "round"))
        else:
            gaps = walk_gaps(self.spark, self._max_rounds, o.seed)
            rows = join_groups(rows, gaps, "round", self._max_rounds, width=2)
        return rows

    def _feature_outputs(self, rows: DataFrame) -> list[Column]:
        x, n, g = F.col("_x"), F.col("_n"), F.col("gap")
        if self.spec.vector_col is not None:
            return [interpolate_array(x, n, g).alias(self.spec.vector_col)]
        return interpolate_scalars(x, n, g, self.spec.feature_names)

    @cached_property
    def synthetic(self) -> DataFrame:
        """Only the synthetic rows, in the output columns (plus provenance if asked)."""
        spec = self.spec
        if not self.gate_is_open:
            return self._empty_output()
        rows = self.points
        if self.group_cols:
            rows = join_groups(rows, self.groups.select(GROUP, *self.group_cols), GROUP, self.n_groups)
        types = dict(self.prepared.dtypes)
        cols: list[Column] = [column(c) for c in self.group_cols]
        cols += [F.lit(None).cast(types[c]).alias(c) for c in spec.keep if c not in self.group_cols]
        if spec.id_col:
            cols.append(F.lit(None).cast(types[spec.id_col]).alias(spec.id_col))
        cols.append(F.lit(float(spec.minority)).alias(spec.label_col))
        cols += self._feature_outputs(rows)
        if self.options.provenance:
            cols += self._provenance(synthetic=True)
        return rows.select(*cols)

    def _shut_vector_size(self, prepared: DataFrame) -> int:
        if self.spec.vector_size is not None:
            return self.spec.vector_size
        col = column(self.spec.vector_col)
        return int(prepared.filter(is_minority(self.spec)).agg(F.max(F.size(col))).first()[0] or 0)

    def _provenance_names(self) -> tuple[str, str]:
        base = self.spec.id_col or "row"
        return f"seed_{base}", f"neighbor_{base}"

    def _provenance(self, synthetic: bool) -> list[Column]:
        seed_name, nb_name = self._provenance_names()
        if synthetic:
            return [
                F.lit(True).alias("is_synthetic"),
                F.col("s_id").alias(seed_name),
                F.col("n_id").alias(nb_name),
                F.col("round").cast("int").alias("round"),
                F.col("gap").alias("gap"),
            ]
        return [
            F.lit(False).alias("is_synthetic"),
            F.lit(None).cast("bigint").alias(seed_name),
            F.lit(None).cast("bigint").alias(nb_name),
            F.lit(None).cast("int").alias("round"),
            F.lit(None).cast("double").alias("gap"),
        ]

    def _prepared_output(self) -> DataFrame:
        cols = [column(c) for c in self.spec.output_columns]
        if self.options.provenance:
            cols += self._provenance(synthetic=False)
        return self.prepared.select(*cols)

    def _empty_output(self) -> DataFrame:
        return self._prepared_output().limit(0)

    # -- 9. union ---------------------------------------------------------

    @cached_property
    def result(self) -> DataFrame:
        """Prepared rows plus synthetic rows; the prepared rows alone while the gate is shut."""
        base = self._prepared_output()
        if not self.gate_is_open:
            return base
        self.active_groups  # raises on invalid input before any neighbour work
        return base.unionByName(self.synthetic)

    @cached_property
    def report(self) -> DataFrame:
        """Row counts of the run: minority, usable, seeds, synthetic, output.

        Summed by Spark from the group counts and the per-seed row counts.
        """
        zero = F.lit(0).cast("bigint")
        parts = self.groups.select(
            F.col("p").cast("bigint").alias("p"), F.col("n").cast("bigint").alias("n"),
            F.col("usable").cast("bigint").alias("usable"), zero.alias("s"), zero.alias("made"),
        )
        shut = self.groups.filter(~F.col("open")).select(GROUP)
        if shut.limit(1).count():
            # Usable rows of groups left alone are counted for the report only.
            raw = raw_minority(self._input, self.spec)
            source = self._input.filter(raw) if raw is not None else self._input
            prepared = prepare(source, self.spec).withColumn(GROUP, self._group_key()).join(shut, GROUP, "left_semi")
            size = self.vector_size if self.spec.vector_col is None else self._shut_vector_size(prepared)
            parts = parts.unionByName(
                prepared.filter(usable_condition(self.spec, size)).select(
                    zero.alias("p"), zero.alias("n"), F.lit(1).cast("bigint").alias("usable"),
                    zero.alias("s"), zero.alias("made"),
                )
            )
        if self.gate_is_open:
            self.active_groups
            parts = parts.unionByName(
                self.seed_rows.select(
                    zero.alias("p"), zero.alias("n"), zero.alias("usable"),
                    F.lit(1).cast("bigint").alias("s"), F.col("_r").cast("bigint").alias("made"),
                )
            )
        t = parts.agg(*[F.coalesce(F.sum(c), zero).alias(c) for c in ("p", "n", "usable", "s", "made")])
        return t.select(
            F.col("p").alias("minority_rows"),
            F.col("usable").alias("usable_rows"),
            F.col("s").alias("seed_rows"),
            F.col("made").alias("synthetic_rows"),
            (F.col("p") + F.col("n") + F.col("made")).alias("output_rows"),
            (F.col("p") + F.col("made")).alias("minority_after"),
        )


def oversample(
    df: DataFrame,
    label_col: str = "IS_TARGET",
    minority: float = 1.0,
    features: list[str] | None = None,
    vector_col: str | None = None,
    id_col: str | None = None,
    keep: tuple[str, ...] = (),
    group_cols: tuple[str, ...] = (),
    **options,
) -> DataFrame:
    """Balance ``df`` by adding synthetic minority rows; see :class:`Oversampler`.

    Usable with ``df.transform(lambda d: oversample(d, ...))``.
    """
    spec = TableSpec(
        label_col, float(minority), tuple(features) if features is not None else None, vector_col, id_col, tuple(keep)
    )
    return Oversampler(df, spec, Options(**options), group_cols).result
