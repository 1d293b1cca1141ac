"""Tests that kernel models do not materialize the kernel-transformed features."""

import numpy as np
import pytest

from tabassay.functions.blocks import Blocks
from tabassay.models import spark_ml
from tabassay.models.catalog import KERNEL_CLASSIFIERS, KERNEL_REGRESSORS
from tabassay.models.examples import Examples, make_examples
from tests.helpers import r2, to_pandas, to_spark


def make_ring_examples(spark, classify: bool) -> Examples:
    a, b, noise = np.random.default_rng(0).normal(size=(3, 1500))
    y = a**2 + b**2 + 0.2 * noise
    df = to_spark(
        spark, id=np.arange(1500), a=a, b=b, y=(y > 1.4).astype(int) if classify else y
    )
    return make_examples(df, "id", ["a", "b"], "y", classify)


def forbid_further_copies(monkeypatch, examples: Examples) -> None:
    assert examples.moments.n == examples.size
    for target, name in (
        (type(examples.frame), "checkpoint"),
        (Blocks, "cache"),
        (spark_ml, "_vectors"),
    ):
        monkeypatch.setattr(
            target, name, lambda *_: pytest.fail("the rows were stored again")
        )


@pytest.mark.parametrize("name", KERNEL_CLASSIFIERS)
def test_kernel_classifiers_do_not_materialize_kernel_features(
    spark, monkeypatch, name
):
    with make_ring_examples(spark, classify=True) as examples:
        forbid_further_copies(monkeypatch, examples)
        predicted = to_pandas(KERNEL_CLASSIFIERS[name](examples)(examples.frame))
    assert (predicted["prediction"] == predicted["label"]).mean() > 0.93


@pytest.mark.parametrize("name", KERNEL_REGRESSORS)
def test_kernel_regressors_do_not_materialize_kernel_features(spark, monkeypatch, name):
    with make_ring_examples(spark, classify=False) as examples:
        forbid_further_copies(monkeypatch, examples)
        predicted = to_pandas(KERNEL_REGRESSORS[name](examples)(examples.frame))
    assert r2(predicted["label"], predicted["prediction"]) > 0.9
