"""Independent component analysis (FastICA, Hyvarinen 1999) over a table of
multichannel samples.

Samples are centred and whitened from their covariance (a d x d matrix built
in one pass); each fixed-point step for the unmixing matrix is one further
pass in which every partition returns E[x g(w'x)] and E[g'(w'x)] for all
components (g = tanh).  Symmetric decorrelation keeps the components
orthogonal.  The separated sources are rescaled so their peak magnitude is 1.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atelier.operators import linalg as LA


def _decorrelate(W):
    s, u = np.linalg.eigh(W @ W.T)
    return u @ np.diag(1.0 / np.sqrt(s)) @ u.T @ W


def fast_ica(df: DataFrame, vec_col: str, max_iter: int = 200, tol: float = 1e-6, seed: int = 0):
    """Unmixing matrix (components x channels), mean and the iteration count."""
    d = LA.dim_of(df, vec_col)
    n, mean, cov = LA.mean_and_covariance(df, vec_col, d, ddof=0)
    vals, vecs = np.linalg.eigh(cov)
    K = np.diag(1.0 / np.sqrt(vals)) @ vecs.T
    W = _decorrelate(np.random.default_rng(seed).normal(size=(d, d)))
    data = df.select(vec_col)
    it = 0
    for it in range(1, max_iter + 1):
        def fn(pdf, W=W):
            Z = (LA.to_matrix(pdf[vec_col]) - mean) @ K.T
            Y = np.tanh(Z @ W.T)
            return np.concatenate([(Y.T @ Z).ravel(), (1 - Y * Y).sum(axis=0)])

        s = LA.partition_sums(data, fn, d * d + d)
        new = s[:d * d].reshape(d, d) / n - (s[d * d:] / n)[:, None] * W
        new = _decorrelate(new)
        converged = np.max(np.abs(np.abs(np.diag(new @ W.T)) - 1)) < tol
        W = new
        if converged:
            break
    return W @ K, mean, it


def separate(df: DataFrame, vec_col: str, unmixing, mean) -> DataFrame:
    """Add `sources`: unmixed components, each scaled to a peak magnitude of 1."""
    S = LA.apply_rows(df, vec_col, lambda X: (X - mean) @ unmixing.T, "sources")
    d = unmixing.shape[0]
    peaks = S.agg(*[F.max(F.abs(F.col("sources")[i])).alias(f"p{i}") for i in range(d)]).first()
    scale = F.array(*[F.lit(1.0 / (peaks[f"p{i}"] or 1.0)) for i in range(d)])
    return S.withColumn("sources", F.zip_with("sources", scale, lambda a, b: a * b))


#: Angles tried between 0 and 90 degrees, and again around the best of them.
ANGLES = 180
UNMIXING = "recording_id long, mean_1 double, mean_2 double, a_1 double, a_2 double, b_1 double, b_2 double"


def _peakedness(m, c, s):
    """Excess kurtosis of c * z1 + s * z2, from the fourth moments of white z."""
    return c ** 4 * m[0] + 4 * c ** 3 * s * m[1] + 6 * c * c * s * s * m[2] + 4 * c * s ** 3 * m[3] + s ** 4 * m[4] - 3


def _unmixing(batches):
    """Unmixing weights per recording: the rotation of the white channels that
    makes both sources least like Gaussian noise."""
    for pdf in batches:
        m = pdf[["m40", "m31", "m22", "m13", "m04"]].to_numpy(dtype=np.float64).T[:, :, None]
        rows, best, step = np.arange(len(pdf)), np.full(len(pdf), np.pi / 4), np.pi / 2 / ANGLES
        for width in (step, 2 * step / ANGLES):
            angle = best[:, None] + (np.arange(ANGLES) - ANGLES / 2) * width
            c, s = np.cos(angle), np.sin(angle)
            best = angle[rows, (_peakedness(m, c, s) ** 2 + _peakedness(m, -s, c) ** 2).argmax(axis=1)]
        turn = np.where((pdf["scale_1"] > 0) & (pdf["scale_2"] > 0), best, 0.0)
        c, s, C, S = np.cos(turn), np.sin(turn), np.cos(pdf["tilt"]), np.sin(pdf["tilt"])
        white = np.array([[C * pdf["scale_1"], S * pdf["scale_1"]], [-S * pdf["scale_2"], C * pdf["scale_2"]]])
        W = np.einsum("ijn,jkn->nik", np.array([[c, s], [-s, c]]), white)
        # The first source is the one that is louder in the first channel, and both keep their channel's sign.
        swap = np.abs(W[:, 0, 0] * W[:, 1, 1]) < np.abs(W[:, 0, 1] * W[:, 1, 0])
        W[swap] = W[swap][:, ::-1]
        W *= np.where(np.einsum("nii->ni", W) < 0, -1.0, 1.0)[:, :, None]
        yield pdf[["recording_id", "mean_1", "mean_2"]].assign(a_1=W[:, 0, 0], a_2=W[:, 0, 1], b_1=W[:, 1, 0], b_2=W[:, 1, 1])


def separate_recordings(samples: DataFrame) -> DataFrame:
    """(recording_id, sample, source_1, source_2): the two sounds mixed into each
    two-channel recording, scaled to a peak of 1.

    With two channels the whole search depends on five fourth moments per
    recording (Comon 1994), so all recordings are solved by three grouped sums,
    however many or long they are.  Where both channels carry one signal, it is the
    first source and the second is 0; a constant recording gives 0 for both.
    `samples` is read several times and should hold each sample once.
    """
    x, y = F.col("channel_1").cast("double"), F.col("channel_2").cast("double")
    spread = samples.groupBy("recording_id").agg(F.avg(x).alias("mean_1"), F.avg(y).alias("mean_2"), F.var_pop(x).alias("v"),
                                                 F.var_pop(y).alias("w"), F.covar_pop(x, y).alias("cov"))
    tilt = F.atan2(2 * F.col("cov"), F.col("v") - F.col("w")) / 2
    half, apart = (F.col("v") + F.col("w")) / 2, F.hypot((F.col("v") - F.col("w")) / 2, F.col("cov"))
    scale = lambda power: F.when(power > 1e-9 * (half + apart), 1 / F.sqrt(power)).otherwise(0.0)
    axes = spread.select("recording_id", "mean_1", "mean_2", tilt.alias("tilt"), scale(half + apart).alias("scale_1"), scale(half - apart).alias("scale_2"))
    u, v = x - F.col("mean_1"), y - F.col("mean_2")
    white = samples.join(axes, "recording_id").select(
        *axes.columns, ((F.cos("tilt") * u + F.sin("tilt") * v) * F.col("scale_1")).alias("p"),
        ((F.cos("tilt") * v - F.sin("tilt") * u) * F.col("scale_2")).alias("q"))
    moments = white.groupBy(*axes.columns).agg(*(F.avg(F.pow("p", F.lit(4 - i)) * F.pow("q", F.lit(i))).alias(f"m{4 - i}{i}") for i in range(5)))
    parted = samples.join(moments.mapInPandas(_unmixing, UNMIXING), "recording_id").select(
        "recording_id", "sample", (F.col("a_1") * u + F.col("a_2") * v).alias("source_1"), (F.col("b_1") * u + F.col("b_2") * v).alias("source_2"))
    peaks = parted.groupBy("recording_id").agg(F.max(F.abs("source_1")).alias("top_1"), F.max(F.abs("source_2")).alias("top_2"))
    level = lambda i: F.when(F.col(f"top_{i}") > 0, F.col(f"source_{i}") / F.col(f"top_{i}")).otherwise(0.0).alias(f"source_{i}")
    return parted.join(peaks, "recording_id").select("recording_id", "sample", level(1), level(2))
