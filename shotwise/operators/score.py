"""Scoring, attribution and set-point search with the deployed forests.

The heavy lifting runs in three ``mapInPandas`` kernels over Arrow batches:
routing each row to its group's model (or a vote of all models), exact tree
attributions, and the greedy set-point search.  Everything around them -
feature extraction, indicator columns, rule checks, stage scoring, ranking -
is Spark SQL expressions, so only the per-batch numpy work runs in Python.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shotwise.functions.text import is_stopped, is_trial
from shotwise.operators import forest as fm
from shotwise.operators.rules import Rule
from shotwise.sources.tables import unique_shots

DEFAULT_THRESHOLD = 0.5
MAX_GROUPS = 1_000_000


def load_thresholds(molds_df: DataFrame, group: str = "mold_code") -> dict[str, float]:
    """Decision threshold per group (null means the default); a small, size-checked table."""
    n = molds_df.count()
    if n > MAX_GROUPS:
        raise ValueError(f"{n} model settings rows; expected one per group")
    out = {}
    for r in molds_df.select(group, "threshold").collect():
        t = r["threshold"]
        out[str(r[group])] = DEFAULT_THRESHOLD if t is None or t != t else float(t)
    return out


def feature_expr(name: str) -> Column:
    """Model input column for a feature name: a numeric column, or an indicator 'column=value'."""
    if name == "working=정지":
        return is_stopped("working").cast("double")
    if name == "tryshot_signal=D":
        return is_trial("tryshot_signal").cast("double")
    if "=" in name:
        col, val = name.split("=", 1)
        return F.coalesce((F.trim(F.col(col)) == F.lit(val)), F.lit(False)).cast("double")
    return F.col(name).cast("double")


def model_frame(shots: DataFrame, forest: fm.Forest, extra: list[str] = (), group: str = "mold_code",
                passthrough: list[str] = ()) -> tuple[DataFrame, list[str]]:
    """Shots with one double column per kernel feature (``_f0`` ...), ``extra`` feature names
    and ``passthrough`` columns carried unchanged."""
    names = list(forest.features)
    for e in extra:
        if e not in names:
            names.append(e)
    cols = [F.col("id"), F.col(group).cast("string").alias("_group")]
    cols += [feature_expr(n).alias(f"_f{i}") for i, n in enumerate(names)]
    cols += [F.col(c) for c in passthrough]
    return shots.select(*cols), names


def _matrix(pdf: pd.DataFrame, k: int) -> np.ndarray:
    if k == 0:
        return np.zeros((len(pdf), 0))
    return pdf[[f"_f{i}" for i in range(k)]].to_numpy(dtype=np.float64, na_value=np.nan)


def _by_group(groups: np.ndarray) -> Iterator[tuple[str, np.ndarray]]:
    """Each group, in order of appearance, with the places of its rows."""
    codes, names = pd.factorize(groups, use_na_sentinel=False)
    places = np.argsort(codes, kind="stable")
    yield from zip(names, np.split(places, np.cumsum(np.bincount(codes, minlength=len(names)))[:-1]))


SCORE_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("mold_code", T.StringType()),
    T.StructField("probability", T.DoubleType()), T.StructField("threshold", T.DoubleType()),
    T.StructField("predicted", T.IntegerType()), T.StructField("source", T.StringType())])


def score(shots: DataFrame, forest: fm.Forest, thresholds: dict[str, float], group: str = "mold_code",
          passthrough: list[str] = (), repeated: bool = False) -> DataFrame:
    """Probability, threshold, class and source ('own' or 'vote') for every row.

    ``passthrough`` columns are carried through the kernel, so later
    aggregations need no join back to the shots.  With ``repeated``, shots
    delivered more than once are scored once; only what the kernel reads of
    them is sorted and shuffled for that.
    """
    frame, names = model_frame(shots, forest, group=group, passthrough=passthrough)
    frame = unique_shots(frame) if repeated else frame
    k = len(names)
    pt = list(passthrough)
    schema = T.StructType(SCORE_SCHEMA.fields + [frame.schema[c] for c in pt])

    def kernel(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            X = _matrix(pdf, k)
            groups = pdf["_group"].to_numpy()
            prob = np.full(len(pdf), np.nan)
            thr = np.full(len(pdf), DEFAULT_THRESHOLD)
            src = np.array(["vote"] * len(pdf), dtype=object)
            for g, rows in _by_group(groups):
                if g in forest.models:
                    prob[rows] = fm.predict(forest.models[g], X[rows])
                    thr[rows] = thresholds.get(g, DEFAULT_THRESHOLD)
                    src[rows] = "own"
            others = np.flatnonzero(src == "vote")
            if len(others):
                prob[others] = fm.vote(forest, X[others])
            pred = np.where(np.isnan(prob), -1, (prob >= thr).astype(np.int32))
            out = pd.DataFrame({"id": pdf["id"].astype("int64"), "mold_code": pdf["_group"],
                                "probability": prob, "threshold": thr, "predicted": pred.astype("int32"),
                                "source": src})
            for c in pt:
                out[c] = pdf[c].to_numpy()
            yield out

    return frame.mapInPandas(kernel, schema)


def explain(shots: DataFrame, forest: fm.Forest, thresholds: dict[str, float], passthrough: list[str] = (),
            group: str = "mold_code", only_failures: bool = False) -> DataFrame:
    """Wide attributions for rows whose group has a model.

    Output: id, mold_code, probability, threshold, predicted, base, one column
    ``shap__<feature>`` per forest feature (null where the group's model does
    not use it), and the ``passthrough`` columns.  With ``only_failures`` only
    rows predicted to fail are returned.
    """
    pt = list(passthrough)
    frame, names = model_frame(shots, forest, group=group, passthrough=pt)
    k = len(forest.features)
    fields = [T.StructField("id", T.LongType()), T.StructField("mold_code", T.StringType()),
              T.StructField("probability", T.DoubleType()), T.StructField("threshold", T.DoubleType()),
              T.StructField("predicted", T.IntegerType()), T.StructField("base", T.DoubleType())]
    fields += [T.StructField(f"shap__{n}", T.DoubleType()) for n in forest.features]
    fields += [frame.schema[c] for c in pt]
    schema = T.StructType(fields)

    def kernel(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            groups = pdf["_group"].to_numpy()
            keep = np.isin(groups, list(forest.models))
            pdf = pdf[keep]
            if pdf.empty:
                continue
            X = _matrix(pdf, len(names))
            groups = pdf["_group"].to_numpy()
            out = []
            for g, rows in _by_group(groups):
                trees = forest.models[g]
                Xg = X[rows]
                prob = fm.predict(trees, Xg)
                thr = thresholds.get(g, DEFAULT_THRESHOLD)
                pred = (prob >= thr).astype(np.int32)
                sel = np.nonzero(pred == 1)[0] if only_failures else np.arange(len(rows))
                if len(sel) == 0:
                    continue
                phi, base = fm.explain(trees, Xg[sel], k)
                used = set(forest.used_features(g))
                part = {"id": pdf["id"].to_numpy()[rows][sel].astype("int64"), "mold_code": groups[rows][sel],
                        "probability": prob[sel], "threshold": np.full(len(sel), thr),
                        "predicted": pred[sel], "base": np.full(len(sel), base)}
                for i, n in enumerate(forest.features):
                    part[f"shap__{n}"] = phi[:, i] if i in used else np.full(len(sel), np.nan)
                frame_part = pd.DataFrame(part)
                for c in pt:
                    frame_part[c] = pdf[c].to_numpy()[rows][sel]
                out.append(frame_part)
            if out:
                res = pd.concat(out, ignore_index=True)
                for n in forest.features:
                    res[f"shap__{n}"] = res[f"shap__{n}"].astype("float64")
                yield res

    out = frame.mapInPandas(kernel, schema)
    # NaN marks "feature not used by this group's model"; make it a SQL null
    shap_cols = [F.when(~F.isnan(F.col(f"`shap__{n}`")), F.col(f"`shap__{n}`")).alias(f"shap__{n}")
                 for n in forest.features]
    return out.select(*[F.col(c) for c in out.columns if not c.startswith("shap__")], *shap_cols)


def explain_long(wide: DataFrame, forest: fm.Forest) -> DataFrame:
    """(id, mold_code, feature, shap, base, probability) for the features each model uses."""
    items = [F.struct(F.lit(n).alias("feature"), F.col(f"`shap__{n}`").alias("shap")) for n in forest.features]
    if not items:
        return wide.sparkSession.createDataFrame(
            [], "id bigint, mold_code string, feature string, shap double, base double, probability double")
    arr = F.filter(F.array(*items), lambda s: s["shap"].isNotNull())
    return wide.select("id", "mold_code", "base", "probability", F.explode(arr).alias("_s")).select(
        "id", "mold_code", "_s.feature", "_s.shap", "base", "probability")


# ----------------------------------------------------------------------------- set-point search

CHANGES_SCHEMA = "array<struct<phase:string,feature:string,old:double,new:double>>"
BLOCKED_SCHEMA = "array<struct<feature:string,reason:string>>"
TARGET = 0.3
MAX_STEPS = 10
MIN_ATTRIBUTION = 1e-6
MIN_GAIN = 0.01


def _priority(phi_row: np.ndarray, cand: list[tuple[int, Rule, int]]) -> list[tuple[int, Rule, int, float]]:
    """Adjustable features by |attribution| (ties by rule position)."""
    items = []
    for fi, rule, ki in cand:
        s = phi_row[ki] if ki is not None else 0.0
        if np.isnan(s) or abs(s) < MIN_ATTRIBUTION:
            continue
        items.append((fi, rule, ki, float(s)))
    items.sort(key=lambda t: (-abs(t[3]), t[1].position))
    return items


def _search_row(x0: np.ndarray, trees, clamp_rules, cand, phi_row, names, bounded: bool):
    """Clamp, then greedy steps for one row; returns the result record."""
    f = lambda x: float(fm.predict(trees, x[None, :])[0])
    p0 = f(x0)
    x = x0.copy()
    changes = []
    for fi, r in clamp_rules:
        v = x[fi]
        if np.isnan(v):
            continue
        nv = v
        if r.low is not None and v < r.low:
            nv = r.low
        if r.high is not None and v > r.high:
            nv = r.high
        if nv != v:
            x[fi] = nv
            changes.append({"phase": "clamp", "feature": names[fi], "old": float(v), "new": float(nv)})
    p1 = f(x)
    best = p1
    blocked = []
    if p1 > TARGET:
        for fi, r, _ki, s in _priority(phi_row, cand):
            if bounded and best <= TARGET:
                break
            v_start = x[fi]
            if np.isnan(v_start):
                continue
            sign = -1.0 if s > 0 else 1.0
            lo = -np.inf if r.range_min is None else r.range_min
            hi = np.inf if r.range_max is None else r.range_max
            if not bounded:
                v = v_start
                for _ in range(MAX_STEPS):
                    c = min(max(v + sign * r.step, lo), hi)
                    xc = x.copy()
                    xc[fi] = c
                    pc = f(xc)
                    if pc < best:
                        best, v = pc, c
                        x[fi] = c
                    else:
                        break
                if x[fi] != v_start:
                    changes.append({"phase": "step", "feature": names[fi], "old": float(v_start),
                                    "new": float(x[fi])})
                if best <= TARGET:
                    break
            else:
                if r.good_mean is None:
                    blocked.append({"feature": names[fi], "reason": "no_mean"})
                    continue
                gm = r.good_mean
                if (sign < 0 and v_start <= gm) or (sign > 0 and v_start >= gm):
                    blocked.append({"feature": names[fi], "reason": "at_or_past_mean"})
                    continue
                p_before = best
                best_c, best_p = None, np.inf
                for k in range(1, MAX_STEPS + 1):
                    c = min(max(v_start + sign * k * r.step, lo), hi)
                    if (sign < 0 and c <= gm) or (sign > 0 and c >= gm):
                        break
                    xc = x.copy()
                    xc[fi] = c
                    pc = f(xc)
                    if pc > p_before:
                        break
                    if pc < best_p:
                        best_c, best_p = c, pc
                if best_c is not None and p_before - best_p > MIN_GAIN:
                    x[fi] = best_c
                    best = best_p
                    changes.append({"phase": "step", "feature": names[fi], "old": float(v_start),
                                    "new": float(best_c)})
    return p0, p1, best, changes, blocked


def recommend(shots: DataFrame, forest: fm.Forest, thresholds: dict[str, float], rules: list[Rule],
              bounded: bool = False, group: str = "mold_code") -> DataFrame:
    """Set-point recommendations for every row predicted to fail by its own group's model."""
    present = set(shots.columns)
    clamp_r = [r for r in rules if r.feature in present and (r.low is not None or r.high is not None)]
    adj_r = [r for r in rules if r.feature in present and r.adjustable and r.step is not None]
    extra = [r.feature for r in clamp_r + adj_r]
    frame, names = model_frame(shots, forest, extra=extra, group=group)
    k = len(forest.features)
    idx = {n: i for i, n in enumerate(names)}
    clamp_rules = [(idx[r.feature], r) for r in clamp_r]
    # attribution index: position among the forest's own features (None when the model never splits on it)
    fpos = {n: i for i, n in enumerate(forest.features)}
    cand = [(idx[r.feature], r, fpos.get(r.feature)) for r in adj_r]
    schema = ("id bigint, initial_probability double, clamped_probability double, final_probability double, "
              "success boolean, changes_json string, blocked_json string")

    def kernel(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            groups = pdf["_group"].to_numpy()
            X = _matrix(pdf, len(names))
            recs = []
            for g, rows in _by_group(groups):
                if g not in forest.models:
                    continue
                trees = forest.models[g]
                prob = fm.predict(trees, X[rows])
                sel = rows[prob >= thresholds.get(g, DEFAULT_THRESHOLD)]
                if len(sel) == 0:
                    continue
                phi, _ = fm.explain(trees, X[sel], k)
                for j, r in enumerate(sel):
                    p0, p1, best, changes, blocked = _search_row(X[r], trees, clamp_rules, cand, phi[j], names,
                                                                 bounded)
                    recs.append((int(pdf["id"].iloc[r]), p0, p1, best, bool(best <= TARGET),
                                 json.dumps(changes), json.dumps(blocked)))
            if recs:
                yield pd.DataFrame(recs, columns=["id", "initial_probability", "clamped_probability",
                                                  "final_probability", "success", "changes_json", "blocked_json"])

    out = frame.mapInPandas(kernel, schema)
    out = out.select("id", "initial_probability", "clamped_probability", "final_probability", "success",
                     F.from_json("changes_json", CHANGES_SCHEMA).alias("changes"),
                     F.from_json("blocked_json", BLOCKED_SCHEMA).alias("blocked"))
    return out if bounded else out.drop("blocked")
