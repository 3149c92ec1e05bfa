"""Fault injection as table augmentation.

Each fault takes a table of real series and returns a table with the same rows, only its target
columns changed. Within one engine (a null engine id is one more engine): ``n`` rows ordered by
cycle, position ``i`` from 0, original value ``x``, and ``mu``/``sigma`` the mean and population
deviation of the engine's original column over non-missing values. Missing cells stay missing.

The random choices (onsets, rates, noise, spike picks) are keyed draws, so a result does not
depend on partitioning, row order or the other engines in the table.

A fault is described by three parts so that several faults can share one pass over the data:
``stats`` (columns whose engine mean/deviation it needs), ``prepare`` (adds helper columns to the
series context, such as a per-engine noise mean or spike gains) and ``outputs`` (new values of its
targets as column expressions of that context).
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultline.functions.draws import DEFAULT_SEED, normal, unit_draw
from faultline.functions.frames import NULLS, for_pandas, from_pandas, returned
from faultline.functions.values import clip_to_band, is_missing
from faultline.operators.joins import join_on
from faultline.operators.sampling import smallest_k
from faultline.operators.series import linear_ramp, mu_col, sd_col, series_context
from faultline.operators.spacing import accept_spaced
from faultline.schema import ENTITY, ORDER, TELEMETRY_COLUMNS

POS = "position"
LEN = "n"


def _i() -> Column:
    return F.col(POS)


def _n() -> Column:
    return F.col(LEN)


def onset_draw(name: str, seed: int = DEFAULT_SEED) -> Column:
    """floor(n * u('<name>.onset', engine)): a position in 0..n-1."""
    return F.floor(_n() * unit_draw(f"{name}.onset", ENTITY, seed=seed)).cast("bigint")


@dataclass
class Drift:
    """Clipped, linearly growing gain from a per-engine onset, shared by all targets.

    Rows with i < s keep x; rows with i >= s become min(max(x * (1 + r (i - s)), low mu), high mu).
    """

    name: str = "gradual_drift"
    targets: tuple = ("sensor_2", "sensor_7")
    rate: tuple = (0.001, 0.003)
    band: tuple = (0.9, 1.1)
    seed: int = DEFAULT_SEED
    onset: Column | None = None
    rate_col: Column | None = None

    @property
    def stats(self):
        return list(self.targets)

    def prepare(self, ctx: DataFrame) -> DataFrame:
        s = self.onset if self.onset is not None else onset_draw(self.name, self.seed)
        lo, hi = self.rate
        r = self.rate_col
        if r is None:
            r = F.lit(lo) + F.lit(hi - lo) * unit_draw(f"{self.name}.rate", ENTITY, seed=self.seed)
        return ctx.withColumn(f"__{self.name}_s", s).withColumn(f"__{self.name}_r", r)

    def outputs(self) -> dict[str, Column]:
        s, r = F.col(f"__{self.name}_s"), F.col(f"__{self.name}_r")
        out = {}
        for c in self.targets:
            gain = F.lit(1.0) + r * (_i() - s)
            drifted = clip_to_band(F.col(c) * gain, F.col(mu_col(c)), *self.band)
            out[c] = F.when(_i() >= s, drifted).otherwise(F.col(c))
        return out


def gradual_drift_fault(**kw) -> Drift:
    return Drift(**kw)


def coupled_drift_fault(**kw) -> Drift:
    """The coupled fault: one drift shared by sensor_11 and sensor_12, with a slower rate."""
    kw.setdefault("name", "coupled_fault")
    kw.setdefault("targets", ("sensor_11", "sensor_12"))
    kw.setdefault("rate", (0.001, 0.0025))
    return Drift(**kw)


@dataclass
class Bias:
    """Constant offset p * mu from a per-engine onset; no clip."""

    name: str = "bias_shift"
    targets: tuple = ("sensor_4", "sensor_8")
    pct: tuple = (0.01, 0.02)
    seed: int = DEFAULT_SEED
    onset: Column | None = None
    pct_col: Column | None = None

    @property
    def stats(self):
        return list(self.targets)

    def prepare(self, ctx: DataFrame) -> DataFrame:
        s = self.onset if self.onset is not None else onset_draw(self.name, self.seed)
        lo, hi = self.pct
        p = self.pct_col
        if p is None:
            p = F.lit(lo) + F.lit(hi - lo) * unit_draw(f"{self.name}.pct", ENTITY, seed=self.seed)
        return ctx.withColumn(f"__{self.name}_s", s).withColumn(f"__{self.name}_p", p)

    def outputs(self) -> dict[str, Column]:
        s, p = F.col(f"__{self.name}_s"), F.col(f"__{self.name}_p")
        return {
            c: F.when(_i() >= s, F.col(c) + p * F.col(mu_col(c))).otherwise(F.col(c))
            for c in self.targets
        }


@dataclass
class Noise:
    """Zero-mean Gaussian noise whose spread ramps from ``ramp[0]`` to ``ramp[1]`` sigma.

    e_i = z_i * sigma * (1 + 2 i / (n - 1)); over the rows whose target is not missing, x becomes
    x + e_i - m with m the mean of those rows' e_i, so the engine mean is kept. A one-row engine or
    one with sigma = 0 is unchanged.
    """

    name: str = "noise_increase"
    target: str = "sensor_3"
    ramp: tuple = (1.0, 3.0)
    seed: int = DEFAULT_SEED
    z: Column | None = None
    reads_context_twice = True

    @property
    def stats(self):
        return [self.target]

    def prepare(self, ctx: DataFrame) -> DataFrame:
        x = self.target
        z = self.z
        if z is None:
            u1 = unit_draw(f"{self.name}.z1", ENTITY, POS, seed=self.seed)
            u2 = unit_draw(f"{self.name}.z2", ENTITY, POS, seed=self.seed)
            z = normal(u1, u2)
        e = z * F.col(sd_col(x)) * linear_ramp(_i(), _n(), *self.ramp)
        ctx = ctx.withColumn(f"__{self.name}_e", e)
        means = ctx.groupBy(ENTITY).agg(
            F.avg(F.when(~is_missing(x), F.col(f"__{self.name}_e"))).alias(f"__{self.name}_m")
        )
        return join_on(ctx, means, [ENTITY], "inner")

    def outputs(self) -> dict[str, Column]:
        x = F.col(self.target)
        e, m = F.col(f"__{self.name}_e"), F.col(f"__{self.name}_m")
        unchanged = is_missing(self.target) | (_n() <= 1) | (F.col(sd_col(self.target)) == 0)
        return {self.target: F.when(unchanged, x).otherwise(x + e - m)}


@dataclass
class Spike:
    """Spaced upward bursts of 1 to 3 rows, at least ``min_gap`` rows after the last burst ended.

    Candidates are the k = max(1, floor(density * n)) positions with the smallest
    u('spike.pick', engine, i), taken in ascending position. With last = -100, a candidate c is
    accepted when c - last >= min_gap; it lasts d = 1 + floor(3 u('spike.duration', engine, c))
    rows, cut at the series end, and adds m * sigma with m = 3 + 2 u('spike.magnitude', engine, c).
    """

    name: str = "spike"
    target: str = "sensor_9"
    density: float = 0.05
    min_gap: int = 10
    duration: tuple = (1, 3)
    magnitude: tuple = (3.0, 5.0)
    seed: int = DEFAULT_SEED
    reads_context_twice = True

    @property
    def stats(self):
        return [self.target]

    def spikes(self, ctx: DataFrame) -> DataFrame:
        """Accepted bursts per engine: position (start), end (exclusive) and gain."""
        n = self.name
        pool = ctx.select(ENTITY, POS, LEN, sd_col(self.target)).withColumn(
            "__pick", unit_draw(f"{n}.pick", ENTITY, POS, seed=self.seed)
        )
        k = F.greatest(F.lit(1), F.floor(F.lit(self.density) * _n()))
        cands = smallest_k(pool, [ENTITY], "__pick", POS, k, _n())
        dlo, dhi = self.duration
        mlo, mhi = self.magnitude
        d = F.lit(dlo) + F.floor(F.lit(dhi - dlo + 1) * unit_draw(f"{n}.duration", ENTITY, POS, seed=self.seed))
        m = F.lit(mlo) + F.lit(mhi - mlo) * unit_draw(f"{n}.magnitude", ENTITY, POS, seed=self.seed)
        cands = cands.select(
            ENTITY,
            F.col(POS).alias("start"),
            F.least(F.col(POS) + d, _n()).cast("bigint").alias("end"),
            (m * F.col(sd_col(self.target))).alias("gain"),
        )
        return accept_spaced(
            cands, [ENTITY], "start", "end", payload=["gain"], gap=self.min_gap, max_span=dhi
        )

    def prepare(self, ctx: DataFrame) -> DataFrame:
        rows = self.spikes(ctx).select(
            ENTITY, F.explode(F.sequence("start", F.col("end") - 1)).alias(POS), F.col("gain").alias(f"__{self.name}_g")
        )
        return join_on(ctx, rows, [ENTITY, POS], "left")

    def outputs(self) -> dict[str, Column]:
        x = F.col(self.target)
        g = F.col(f"__{self.name}_g")
        return {self.target: F.when(g.isNotNull() & ~is_missing(self.target), x + g).otherwise(x)}


def standard_faults(seed: int = DEFAULT_SEED) -> dict[int, object]:
    """The five catalogue faults by label, with their default settings."""
    return {
        1: Drift(seed=seed),
        2: Bias(seed=seed),
        3: Noise(seed=seed),
        4: Spike(seed=seed),
        5: coupled_drift_fault(seed=seed),
    }


def _shared(ctx: DataFrame, faults) -> DataFrame:
    """The series context, stored when several branches of the plan read it.

    Noise and spike faults aggregate over the context and join the result back, so without
    this every branch would recompute the positions and their shuffles.
    """
    if any(getattr(f, "reads_context_twice", False) for f in faults):
        from faultline.session import stored

        return stored(ctx)
    return ctx


def inject(df: DataFrame, fault) -> DataFrame:
    """Apply one fault to every engine of ``df``; same rows and columns, targets changed."""
    ctx = _shared(series_context(df, fault.stats, ENTITY, ORDER, POS, LEN), [fault])
    ctx = fault.prepare(ctx)
    outs = fault.outputs()
    return ctx.select(*[outs.get(c, F.col(c)).alias(c) for c in df.columns])


def gradual_drift(df: DataFrame, **kw) -> DataFrame:
    return inject(df, Drift(**kw))


def bias_shift(df: DataFrame, **kw) -> DataFrame:
    return inject(df, Bias(**kw))


def noise_increase(df: DataFrame, **kw) -> DataFrame:
    return inject(df, Noise(**kw))


def intermittent_spike(df: DataFrame, **kw) -> DataFrame:
    return inject(df, Spike(**kw))


def coupled_fault(df: DataFrame, **kw) -> DataFrame:
    return inject(df, coupled_drift_fault(**kw))


def clip_columns_to_band(df: DataFrame, cols=("sensor_2", "sensor_7"), band=(0.9, 1.1)) -> DataFrame:
    """engine_id, cycle and each column limited to [low, high] times its engine mean."""
    from faultline.operators.series import moments

    stats = moments(df, [ENTITY], list(cols))
    joined = join_on(df.select(ENTITY, ORDER, *cols), stats, [ENTITY], "inner")
    return joined.select(ENTITY, ORDER, *[clip_to_band(c, mu_col(c), *band).alias(c) for c in cols])


def inject_all(df: DataFrame, faults: dict[int, object], healthy_label: int = 0) -> DataFrame:
    """The healthy copy and one copy per fault in a single pass: 26 columns plus fault_label.

    Position, length and every target's statistics are computed once; each input row then emits
    one variant per class with ``inline``. The result equals the union of ``inject`` per fault.
    """
    stats = sorted({c for f in faults.values() for c in f.stats})
    ctx = _shared(series_context(df, stats, ENTITY, ORDER, POS, LEN), faults.values())
    for f in faults.values():
        ctx = f.prepare(ctx)
    variants = [F.struct(F.lit(healthy_label).alias("fault_label"), *[F.col(c).alias(c) for c in df.columns])]
    for label, f in faults.items():
        outs = f.outputs()
        variants.append(
            F.struct(F.lit(label).alias("fault_label"), *[outs.get(c, F.col(c)).alias(c) for c in df.columns])
        )
    return ctx.select(F.inline(F.array(*variants))).select(*df.columns, "fault_label")


def tag_class(df: DataFrame, catalog: DataFrame, label: int) -> DataFrame:
    """Add fault_label, fault_type and fault_target of one catalogue entry to every row."""
    # The catalogue is a fixed six-row table; its entry becomes three literals.
    row = catalog.where(F.col("fault_label") == label).select("fault_type", "fault_target").collect()
    if len(row) != 1:
        raise ValueError(f"fault label {label} must occur once in the catalogue, found {len(row)}")
    return df.withColumns(
        {
            "fault_label": F.lit(label).cast("int"),
            "fault_type": F.lit(row[0]["fault_type"]),
            "fault_target": F.lit(row[0]["fault_target"]),
        }
    )


def tag_with_catalog(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add fault_type and fault_target from the catalogue row of each row's fault_label.

    The catalogue has one row per class and a fixed size, so it is broadcast.
    """
    cat = catalog.select("fault_label", "fault_type", "fault_target")
    return df.join(F.broadcast(cat), "fault_label", "left").select(
        *[c for c in df.columns], "fault_type", "fault_target"
    )


def apply_fault(df: DataFrame, catalog: DataFrame, label: int, faults=None) -> DataFrame:
    """Run the catalogue fault with ``label`` on every engine and tag every row with its class."""
    faults = faults or standard_faults()
    return tag_class(inject(df.select(*TELEMETRY_COLUMNS), faults[label]), catalog, label)


def union_classes(df: DataFrame, catalog: DataFrame, faults=None) -> DataFrame:
    """The healthy copy and the five faulty copies of every row, tagged with their classes.

    Computed in the single shared pass of ``inject_all``; it equals ``union_classes_plain``.
    """
    faults = faults or standard_faults()
    six = inject_all(df.select(*TELEMETRY_COLUMNS), faults)
    return tag_with_catalog(six, catalog)


def union_classes_plain(df: DataFrame, catalog: DataFrame, faults=None) -> DataFrame:
    """Union all of the tagged healthy copy and each tagged fault, columns matched by name."""
    faults = faults or standard_faults()
    base = df.select(*TELEMETRY_COLUMNS)
    out = tag_class(base, catalog, 0)
    for label in sorted(faults):
        out = out.unionByName(apply_fault(base, catalog, label, faults))
    return out


def apply_custom_fault(
    df: DataFrame,
    fault_func: Callable[[pd.DataFrame], tuple[pd.DataFrame, str]],
    label: int,
    fault_type: str,
    statistics: tuple[str, ...] = (),
    piece: int = 20_000,
) -> DataFrame:
    """Run a user's pandas function over every engine's series and tag its output.

    ``fault_func`` receives up to ``piece`` successive rows of one engine, sorted by cycle, and returns
    the changed frame and the pipe-joined target text. So that it need not see the whole series, each
    row carries position (from 0), n (the series' length) and, for each column in ``statistics``,
    mean_<column> and std_<column> over the engine's non-missing values. Long engines are spread over
    many tasks. Missing cells that the function leaves alone stay what they were, null or NaN.
    """
    from pyspark.sql import types as T

    columns = list(df.columns)
    tags = "fault_label int, fault_type string, fault_target string"
    rows = series_context(df, list(statistics), ENTITY, ORDER, "position", "n")
    rows = rows.withColumnsRenamed({k: v for c in statistics for k, v in ((mu_col(c), f"mean_{c}"), (sd_col(c), f"std_{c}"))})
    rows = for_pandas(rows.withColumn("__piece", F.floor(F.col("position") / piece)), columns)

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(ORDER, kind="stable").reset_index(drop=True)
        changed, target = fault_func(pdf.drop(columns=["__piece", NULLS]))
        return changed[columns].assign(**{NULLS: pdf[NULLS].reindex(changed.index), "fault_label": label, "fault_type": fault_type, "fault_target": target})

    schema = T.StructType([*returned(rows.select(*columns, NULLS)), *T.StructType.fromDDL(tags)])
    unknown = (F.shiftright(NULLS, columns.index(ENTITY)) % 2).alias("__unknown")
    return from_pandas(rows.groupBy(ENTITY, unknown, "__piece").applyInPandas(run, schema), df.schema, columns)


def fault_effects(labelled: DataFrame, targets, label: str = "fault_label") -> DataFrame:
    """Per (faulty label, target sensor): pairs with the healthy copy of the same engine cycle,
    how many differ, and the mean and mean absolute difference.

    ``labelled`` holds one row per (label, engine, cycle); ``targets`` lists (label, sensors).
    All labels meet in one aggregation keyed by (engine, cycle): each label's reading becomes
    a column, so no label is joined to the healthy rows separately.
    """
    sensors = sorted({s for _, ss in targets for s in ss})
    labels = sorted({0} | {lab for lab, _ in targets})
    wide = labelled.groupBy(ENTITY, ORDER).agg(
        *[
            F.max(F.when(F.col(label) == lab, F.col(s))).alias(f"__{lab}_{s}")
            for lab in labels
            for s in sensors
        ],
        *[F.max(F.when(F.col(label) == lab, F.lit(1))).alias(f"__has_{lab}") for lab in labels],
    )
    aggs = []
    for lab, ss in targets:
        for s in ss:
            f, h = F.col(f"__{lab}_{s}"), F.col(f"__0_{s}")
            ok = (F.col(f"__has_{lab}") == 1) & (F.col("__has_0") == 1) & ~is_missing(f) & ~is_missing(h)
            d = F.when(ok, f - h)
            aggs += [
                F.count(d).alias(f"{lab}_{s}__pairs"),
                F.count(F.when(ok & (f != h), 1)).alias(f"{lab}_{s}__changed"),
                F.avg(d).alias(f"{lab}_{s}__mean"),
                F.avg(F.abs(d)).alias(f"{lab}_{s}__abs"),
            ]
    totals = wide.agg(*aggs)
    rows = [
        F.struct(
            F.lit(lab).cast("int").alias(label),
            F.lit(s).alias("sensor"),
            F.col(f"{lab}_{s}__pairs").cast("bigint").alias("pairs"),
            F.col(f"{lab}_{s}__changed").cast("bigint").alias("changed"),
            F.col(f"{lab}_{s}__mean").alias("mean_delta"),
            F.col(f"{lab}_{s}__abs").alias("mean_abs_delta"),
        )
        for lab, ss in targets
        for s in ss
    ]
    return totals.select(F.inline(F.array(*rows)))
