"""Colours and regions of pictures, and sounds told apart, on made-up input."""

import numpy as np
import pandas as pd
import pytest

from atelier.operators import ica

PIXELS = "image_id long, row int, col int, red int, green int, blue int"


def sounds(n):
    t = np.arange(n)
    return np.stack([np.sin(t / 9.0), np.random.default_rng(n).laplace(size=n)])


def matches(found, truth):
    """For each true sound, its strongest correlation with a found one."""
    return np.abs(np.corrcoef(np.vstack([found, truth]))[:2, 2:]).max(axis=0)


def test_recordings_are_parted_whatever_the_mix(spark):
    rng, frames, truth = np.random.default_rng(5), [], {}
    for number in range(6):
        mix = rng.normal(size=(2, 2)) + 2 * np.eye(2)
        truth[number] = sounds(3000 + number)
        x = np.round(3000 * mix @ truth[number] + 120)
        frames.append(pd.DataFrame({"recording_id": number, "sample": np.arange(x.shape[1]), "channel_1": x[0], "channel_2": x[1]}))
    tone = np.round(900 * np.sin(np.arange(500) / 7))
    frames.append(pd.DataFrame({"recording_id": 7, "sample": np.arange(500), "channel_1": 5.0, "channel_2": -3.0}))
    frames.append(pd.DataFrame({"recording_id": 8, "sample": np.arange(500), "channel_1": tone, "channel_2": 2 * tone}))
    got = ica.separate_recordings(spark.createDataFrame(pd.concat(frames)).persist()).toPandas().sort_values(["recording_id", "sample"])
    for number, sound in truth.items():
        found = got[got.recording_id == number][["source_1", "source_2"]].to_numpy().T
        assert matches(found, sound).min() > 0.995
        assert np.abs(found).max(axis=1) == pytest.approx([1, 1])
    assert (got[got.recording_id == 7][["source_1", "source_2"]] == 0).all(axis=None)
    alone = got[got.recording_id == 8]
    assert np.corrcoef(alone.source_1 + alone.source_2, tone)[0, 1] == pytest.approx(1)
    assert min(alone.source_1.abs().max(), alone.source_2.abs().max()) == 0


@pytest.mark.parametrize("seed", [1, 2])
def test_fixed_point_steps_find_the_same_sources(spark, seed):
    truth = sounds(2000)
    x = np.random.default_rng(seed).normal(size=(2, 2)) @ truth
    df = spark.createDataFrame([(i, x[:, i].tolist()) for i in range(x.shape[1])], "t long, channels array<double>").persist()
    unmixing, mean, _ = ica.fast_ica(df, "channels")
    found = np.array([r["sources"] for r in ica.separate(df, "channels", unmixing, mean).orderBy("t").collect()]).T
    assert matches(found, truth).min() > 0.99
