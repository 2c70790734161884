"""Delay models of the flight study.

Linear models are fitted from distributed moment matrices (one aggregation
pass; the driver solves a small system), so screening many factor sets, a
stepwise search, a penalty path or ten cross-validation folds each cost one
or two scans of the flights.  Predictions are Spark Column expressions, and
errors are grouped aggregations of them."""

from __future__ import annotations

import hashlib
import json

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halyard.functions.scalar import clock_hour, day_part, week_of_month
from halyard.operators.evaluation import regression_report
from halyard.operators.linear import (
    Moments, backward_aic, cell_regression, elastic_net, information_criteria, moments, ols, ols_summary,
    pca_from_moments, ridge, sse_from_moments,
)
from halyard.operators.sampling import nested_sizes, row_key, split_exact, uniform
from halyard.plans.flights import flights, operated
from halyard.session import checkpoint_dir, scratch_path

CAUSES = ["CarrierDelay", "WeatherDelay", "NASDelay", "SecurityDelay", "LateAircraftDelay"]


def _num(cols: list[str]) -> dict[str, Column]:
    return {c: F.col(c).cast("double") for c in cols}


def _complete(df: DataFrame, cols: list[str]) -> DataFrame:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.filter(cond)


def _rows(spark: SparkSession, result: list[tuple], schema: str) -> DataFrame:
    """A small result table (model summaries) as a DataFrame."""
    def plain(v):
        if isinstance(v, np.generic):
            v = v.item()
        if isinstance(v, float) and not np.isfinite(v) and np.isnan(v):
            return None
        return v
    return spark.createDataFrame([tuple(plain(v) for v in r) for r in result], schema)


def departure_delay_ols(spark: SparkSession, data_dir: str) -> DataFrame:
    """OLS of departure delay on the five delay causes and month indicators
    (levels 2-12), with standard errors, t values and a '_model' row holding
    R², residual standard error and adjusted R²."""
    f = _complete(flights(spark, data_dir), ["DepDelay", *CAUSES, "Month"])
    cols = _num([*CAUSES, "DepDelay"])
    months = {f"Month={m}": (F.col("Month") == m).cast("double") for m in range(2, 13)}
    cols.update(months)
    m = moments(f, cols)
    fit = ols(m, [*CAUSES, *months], "DepDelay")
    return _rows(spark, ols_summary(fit), "term string, estimate double, std_error double, t double")


SCREEN_FACTORS = ["Month", "DayofMonth", "DayOfWeek", "week_of_month", "dep_hour", "arr_hour",
                  "dep_daypart", "arr_daypart", "UniqueCarrier", "Origin", "Dest"]
SCREEN_COMBOS = ["Month+DayOfWeek", "dep_hour+UniqueCarrier",
                 "Month+DayOfWeek+dep_hour+UniqueCarrier"]


def delay_factor_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjusted R² of arrival delay on single calendar, clock and carrier
    factors and on three combinations.  One scan produces cell statistics
    (count, sum, sum of squares of ArrDelay) for every term set; each fit is
    then solved from its cells, which are bounded by the product of the
    factors' level counts."""
    f = operated(flights(spark, data_dir)).filter(F.col("ArrDelay").isNotNull())
    f = f.withColumns({"week_of_month": week_of_month("DayofMonth"),
                       "dep_hour": clock_hour("CRSDepTime"), "arr_hour": clock_hour("CRSArrTime")}) \
         .withColumns({"dep_daypart": day_part("dep_hour"), "arr_daypart": day_part("arr_hour")})
    sets = [[c] for c in SCREEN_FACTORS] + [s.split("+") for s in SCREEN_COMBOS]
    entries = F.explode(F.array(*[
        F.struct(F.lit("+".join(s)).alias("term_set"),
                 F.array(*[F.col(c).cast("string") for c in s]).alias("key")) for s in sets]))
    y = F.col("ArrDelay").cast("double")
    cells = f.select(entries.alias("_e"), y.alias("y")).groupBy("_e.term_set", "_e.key").agg(
        F.count(F.lit(1)).alias("n"), F.sum("y").alias("s"), F.sum(F.col("y") * F.col("y")).alias("ss"))
    by_set: dict[str, list] = {}
    for r in cells.collect():
        by_set.setdefault(r["term_set"], []).append((tuple(r["key"]), r["n"], r["s"], r["ss"]))
    out = []
    for s in sets:
        name = "+".join(s)
        c = by_set.get(name, [])
        if not c:
            continue
        n, p, r2, adj = cell_regression(c, len(s))
        out.append((name, int(n), int(p), r2, adj))
    return _rows(spark, out, "term_set string, n bigint, p int, r2 double, adj_r2 double")


IC_LADDER = [("dep", ["DepDelay"]), ("dep+weather", ["DepDelay", "WeatherDelay"]),
             ("dep+weather+nas", ["DepDelay", "WeatherDelay", "NASDelay"]),
             ("all", ["DepDelay", "WeatherDelay", "NASDelay", "LateAircraftDelay"])]


def delay_information_criteria(spark: SparkSession, data_dir: str) -> DataFrame:
    """AIC and BIC of a nested ladder of arrival-delay models (one moment
    pass shared by all four fits)."""
    cols = ["ArrDelay", "DepDelay", "WeatherDelay", "NASDelay", "LateAircraftDelay"]
    f = _complete(flights(spark, data_dir), cols)
    m = moments(f, _num(cols))
    out = []
    for name, feats in IC_LADDER:
        fit = ols(m, feats, "ArrDelay")
        aic, bic = information_criteria(fit)
        out.append((name, int(fit.n), fit.p, fit.rss, aic, bic))
    return _rows(spark, out, "model string, n bigint, p int, rss double, aic double, bic double")


STEP_NUMERIC = ["DepDelay", "Distance", "TaxiIn", "TaxiOut"]
STEP_LEVELS = ["Month", "DayOfWeek", "UniqueCarrier", "dep_hour", "week_of_month", "arr_hour"]


def arrival_delay_stepwise_aic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backward elimination of arrival-delay predictors by AIC, with its trace.

    Candidates are known measures of the flight and an indicator for each level but
    the smallest of calendar, carrier and hours.  The delay causes are left out, as
    they add up to the arrival delay.  All models come from one moment matrix."""
    f = operated(flights(spark, data_dir)).withColumns({
        "dep_hour": clock_hour("CRSDepTime"), "arr_hour": clock_hour("CRSArrTime"), "week_of_month": week_of_month("DayofMonth")})
    f = _complete(f, ["ArrDelay", *STEP_NUMERIC, *STEP_LEVELS])
    levels = f.agg(*[F.sort_array(F.collect_set(c)).alias(c) for c in STEP_LEVELS]).first()
    cols = _num([*STEP_NUMERIC])
    cols |= {f"{c}={level}": (F.col(c) == level).cast("double") for c in STEP_LEVELS for level in levels[c][1:]}
    trace = backward_aic(moments(f, cols | _num(["ArrDelay"])), list(cols), "ArrDelay") if levels["Month"] else []
    return _rows(spark, trace, "step int, removed string, aic double, terms_left int")


PCA_FEATURES = ["DepDelay", "ArrDelay", "Distance", "TaxiIn", "TaxiOut", "AirTime", "CRSElapsedTime"]


def delay_pca(spark: SparkSession, data_dir: str) -> DataFrame:
    """Principal components of standardised flight measures: eigenvalues of
    the correlation matrix, their shares and the signed loadings."""
    f = _complete(flights(spark, data_dir), PCA_FEATURES)
    m = moments(f, _num(PCA_FEATURES))
    names, vals, vecs, _, _ = pca_from_moments(m, PCA_FEATURES)
    total = float(vals.sum())
    cum = np.cumsum(vals) / total
    out = []
    for j in range(len(vals)):
        for i, name in enumerate(names):
            out.append((j + 1, name, float(vals[j]), float(vals[j] / total), float(cum[j]),
                        float(vecs[i, j])))
    return _rows(spark, out, "component int, feature string, variance double, share double, "
                             "cumulative double, loading double")


PCR_PREDICTORS = ["DepDelay", "Distance", "TaxiIn", "TaxiOut", "AirTime", "CRSElapsedTime",
                  "Month", "DayOfWeek", "dep_hour", "arr_hour"]


def _pcr_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    f = operated(flights(spark, data_dir)).withColumns(
        {"dep_hour": clock_hour("CRSDepTime"), "arr_hour": clock_hour("CRSArrTime")})
    return _complete(f, ["ArrDelay", *PCR_PREDICTORS])


def delay_pc_regression(spark: SparkSession, data_dir: str, k: int = 6, seed: int = 0) -> DataFrame:
    """Arrival delay on the first ``k`` principal components of the
    standardised predictors; scaling and components come from the training
    80 % only, and the target is never an input."""
    f = _pcr_rows(spark, data_dir)
    f = f.withColumn("split", F.when(uniform(row_key(f), f"{seed}:pcr") < 0.8, "train").otherwise("test"))
    cols = _num([*PCR_PREDICTORS, "ArrDelay"])
    m = moments(f.filter(F.col("split") == "train"), cols)
    names, vals, vecs, mean, sd = pca_from_moments(m, PCR_PREDICTORS)
    kk = min(k, len(names))
    v = vecs[:, :kk]
    # Component scores z = V'((x - mean)/sd); regress y on z using moments.
    fi = m.index(names)
    ti = m.names.index("ArrDelay")
    c = m.centered()
    d = np.diag(1.0 / sd)
    szz = v.T @ d @ c[np.ix_(fi, fi)] @ d @ v
    szy = v.T @ d @ c[fi, ti]
    bz = np.linalg.solve(szz, szy)
    w = d @ v @ bz                         # raw-scale coefficients
    intercept = m.mean[ti] - m.mean[fi] @ w
    pred = F.lit(float(intercept))
    for name, wi in zip(names, w):
        pred = pred + F.lit(float(wi)) * F.col(name).cast("double")
    rep = regression_report(f.select("split", F.col("ArrDelay").cast("double").alias("a"), pred.alias("p")),
                            ["split"], "a", "p")
    return rep.select("split", "n", "rmse", "mae", "r2")


PENALTIES = [1.0, 0.1, 0.01, 0.001, 0.0001, 0.0]


def delay_penalty_cv(spark: SparkSession, data_dir: str, folds: int = 10, seed: int = 0) -> DataFrame:
    """Ten-fold cross-validated RMSE of ridge and lasso over a penalty grid.
    One pass computes shifted moments per fold; each training set's moments
    are the total minus its fold, and each fold's squared error follows from
    its own moments, so no fit rescans the data."""
    f = _pcr_rows(spark, data_dir)
    fold = (F.floor(uniform(row_key(f), f"{seed}:folds") * folds)).cast("int")
    cols = _num([*PCR_PREDICTORS, "ArrDelay"])
    from halyard.operators.linear import column_means
    shift = column_means(f, cols)
    per = moments(f, cols, by=fold, shift=shift)
    total = None
    for mm in per.values():
        total = mm if total is None else total + mm
    out = []
    for model in ("ridge", "lasso"):
        rows = []
        warm: dict = {}
        # Penalties run from strongest to weakest, each lasso fit starting
        # from the previous solution of its fold (a warm-started path).
        for alpha in PENALTIES:
            rmses = []
            for k_, test in per.items():
                train = total - test
                if model == "ridge":
                    fit = ridge(train, PCR_PREDICTORS, "ArrDelay", alpha)
                else:
                    fit = elastic_net(train, PCR_PREDICTORS, "ArrDelay", alpha, l1_ratio=1.0,
                                      start=warm.get(k_))
                    warm[k_] = fit.scaled_coef
                rmses.append(np.sqrt(sse_from_moments(test, fit, "ArrDelay") / test.n))
            rows.append([model, alpha, float(np.mean(rmses))])
        best = min(rows, key=lambda r: (r[2], -r[1]))
        out += [(r[0], r[1], r[2], r is best) for r in rows]
    return _rows(spark, out, "model string, alpha double, cv_rmse double, best boolean")


HOLDOUT_NUMERIC = ["DepDelay", "Distance", "DayOfWeek", "dep_hour"]


def arrival_delay_holdout_model(spark: SparkSession, data_dir: str, seed: int = 0,
                                model_path: str | None = None) -> DataFrame:
    """OLS of arrival delay on standardised numeric terms and carrier and
    month indicators (first level dropped), fitted on the training split of
    an exact 20 % holdout / 50-30-20 split; errors per split.  The fitted
    model (terms, scaling, coefficients) is saved as JSON."""
    f = operated(flights(spark, data_dir)).withColumn("dep_hour", clock_hour("CRSDepTime"))
    f = _complete(f, ["ArrDelay", "DepDelay", "Distance", "Month", "DayOfWeek", "UniqueCarrier", "dep_hour"])
    sizes = nested_sizes(("holdout", 0.2), [("train", 0.5), ("validation", 0.3)], "test")
    f = split_exact(f, sizes, seed=f"{seed}:holdout", part_col="split")
    # The split feeds six passes (levels, scaling, moments, scoring); write
    # it once to the checkpoint folder instead of recomputing its ranking.
    checkpoint_dir(spark)
    f = f.checkpoint()
    train = f.filter(F.col("split") == "train")
    lv = train.agg(F.sort_array(F.collect_set("UniqueCarrier")).alias("c"),
                   F.sort_array(F.collect_set("Month")).alias("m")).first()
    carriers, months = lv["c"][1:], lv["m"][1:]
    cols = _num(HOLDOUT_NUMERIC)
    scale = moments(train, cols)
    mean = scale.mean
    sd = np.sqrt(np.maximum(np.diag(scale.centered()) / max(scale.n - 1, 1), 0.0))
    sd = np.where(sd > 0, sd, 1.0)
    z = {f"z_{c}": (F.col(c).cast("double") - float(mu)) / float(s)
         for c, mu, s in zip(HOLDOUT_NUMERIC, mean, sd)}
    z.update({f"carrier={c}": (F.col("UniqueCarrier") == c).cast("double") for c in carriers})
    z.update({f"month={m}": (F.col("Month") == m).cast("double") for m in months})
    z["ArrDelay"] = F.col("ArrDelay").cast("double")
    feats = [k for k in z if k != "ArrDelay"]
    fit = ols(moments(train, z), feats, "ArrDelay")
    if model_path is None:
        tag = hashlib.sha1(data_dir.encode()).hexdigest()[:12]
        model_path = scratch_path(spark, f"arrival_delay_model_{tag}")
    spec = {"numeric": HOLDOUT_NUMERIC, "mean": list(map(float, mean)), "sd": list(map(float, sd)),
            "carriers": carriers, "months": months, "terms": fit.features,
            "coef": list(map(float, fit.coef)), "intercept": fit.intercept}
    spark.createDataFrame([(json.dumps(spec),)], "model string").coalesce(1) \
         .write.mode("overwrite").text(model_path)
    pred = fit.predict(z)
    rep = regression_report(f.select("split", F.col("ArrDelay").cast("double").alias("a"), pred.alias("p")),
                            ["split"], "a", "p")
    return rep.select("split", "n", "rmse", "mae", "max_error", "mape", "r2")


def weather_month_regression(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Arrival delay on weather delay and month indicators with MLlib's
    normal-equation solver, fitted on a reproducible 70 % of rows."""
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression
    f = _complete(flights(spark, data_dir), ["ArrDelay", "WeatherDelay", "Month"])
    f = f.select(F.col("ArrDelay").cast("double").alias("label"),
                 F.col("WeatherDelay").cast("double").alias("WeatherDelay"),
                 *[(F.col("Month") == m).cast("double").alias(f"m{m}") for m in range(2, 13)],
                 F.when(uniform(row_key(f), f"{seed}:weather") < 0.7, "train").otherwise("test").alias("split"))
    va = VectorAssembler(inputCols=["WeatherDelay", *[f"m{m}" for m in range(2, 13)]], outputCol="features")
    data = va.transform(f)
    lr = LinearRegression(solver="normal", regParam=0.0, standardization=False)
    model = lr.fit(data.filter(F.col("split") == "train"))
    scored = model.transform(data)
    rep = regression_report(scored, ["split"], "label", "prediction")
    return rep.select("split", "n", "r2", "rmse")


def flight_sample_and_splits(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Sizes of an exact seeded sample, an exact 20 % holdout and a
    class-stratified 30 % test split (direction labels of the currency
    bars); membership follows a seeded hash of each row's content."""
    from halyard.operators.sampling import exact_sizes, sample_n
    from halyard.plans.fx import clean_bars, targets
    f = flights(spark, data_dir)
    s = sample_n(f, 1000, seed=f"{seed}:sample").agg(F.count(F.lit(1)).alias("rows")) \
        .select(F.lit("sample").alias("method"), F.lit("sample").alias("part"), F.lit(0).alias("class"), "rows")
    h = split_exact(f, exact_sizes(("holdout", "floor:0.2"), ("train", "rest")), seed=f"{seed}:holdout") \
        .groupBy("part").agg(F.count(F.lit(1)).alias("rows")) \
        .select(F.lit("holdout").alias("method"), "part", F.lit(0).alias("class"), "rows")
    t = targets(clean_bars(spark, data_dir)).select("symbol", "ts", F.col("class1").alias("class"))
    st = split_exact(t, exact_sizes(("test", "floor:0.3"), ("train", "rest")), seed=f"{seed}:strata",
                     key=F.concat_ws("\u0001", "symbol", F.col("ts").cast("string")), by=["class"]) \
        .groupBy("part", "class").agg(F.count(F.lit(1)).alias("rows")) \
        .select(F.lit("stratified").alias("method"), "part", "class", "rows")
    return s.unionByName(h).unionByName(st)
