import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from panelcast.operators import correlation
from panelcast.plans import profiles
from panelcast.plans.common_sql import LABELLED_PANEL
from tests.support import run_sql

pytestmark = pytest.mark.usefixtures("spread_out")


def _make_df(spark, **columns):
    arrays = {
        name: pa.array(v, pa.float64(), from_pandas=True) for name, v in columns.items()
    }
    return spark.createDataFrame(pa.table(arrays))


def test_correlations_use_pairwise_complete_rows_and_are_stable_for_large_means(spark):
    rng = np.random.default_rng(2)
    input_pdf = pd.DataFrame(
        rng.normal(size=(500, 3)).cumsum(axis=1) + 1e6, columns=list("abc")
    )
    input_pdf = input_pdf.mask(rng.random(input_pdf.shape) < 0.3)
    input_pdf["constant_beside_a"] = np.where(
        input_pdf["a"].notna(), 0.1, rng.random(500)
    )
    correlations_df = correlation.correlation_table(
        _make_df(spark, **input_pdf), list(input_pdf)
    )
    actual = correlations_df.toPandas().pivot(
        index="measure_a", columns="measure_b", values="correlation"
    )
    np.testing.assert_allclose(actual, input_pdf.corr(), atol=1e-9)
    assert np.isnan(actual.loc["a", "constant_beside_a"])


@pytest.fixture(params=["small_tables", "awkward_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_density_curves_match_exact_gaussian_kde(spark, tables):
    panel_pdf = pd.DataFrame(run_sql(LABELLED_PANEL, tables))
    humidity = panel_pdf["relative_humidity_2m_mean"]
    series = {
        "temp_max": panel_pdf["temperature_2m_max"],
        "temp_min": panel_pdf["temperature_2m_min"],
        "wet_rain": panel_pdf["rain_sum"][panel_pdf["rain_sum"] > 0],
        "humidity_dry": humidity[panel_pdf["rain_tomorrow"] == 0],
        "humidity_rain": humidity[panel_pdf["rain_tomorrow"] == 1],
    }
    curves_pdf = (
        profiles.density_curves(spark, tables).toPandas().sort_values("point_no")
    )
    for name, column in series.items():
        values = column.dropna().to_numpy()
        curve = curves_pdf[curves_pdf["series"] == name]
        bandwidth = values.std(ddof=1) * len(values) ** -0.2
        padding = 0 if name == "wet_rain" else 3 * bandwidth
        grid = np.linspace(values.min() - padding, values.max() + padding, 200)
        kernels = np.exp(-(((grid[:, None] - values) / bandwidth) ** 2) / 2)
        density = kernels.mean(axis=1) / bandwidth / np.sqrt(2 * np.pi)
        np.testing.assert_allclose(curve["bandwidth"], bandwidth)
        np.testing.assert_allclose(curve["x"], grid)
        np.testing.assert_allclose(curve["density"], density, atol=1e-4 * density.max())
