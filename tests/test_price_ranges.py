"""Price ranges against NumPy quantiles of the asked prices' errors."""

from __future__ import annotations

import os

import numpy as np
import pytest
from tasador.plans import preset as P
from tasador.plans import serving
from tasador.plans.features import build_feature_table


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.001"])
def test_ranges(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    listings = serving.ServedModels(spark, data_dir).score(build_feature_table(spark, data_dir)).select(
        P.SEGMENT, "property_type", "price_usd", "predicted_price_usd").dropna(subset=["predicted_price_usd"]).toPandas()
    listings["u"] = listings.price_usd / listings.predicted_price_usd
    rows = serving.price_ranges(spark, data_dir).collect()
    assert len(rows) == serving.validate_requests(spark, data_dir).where("accepted").count()
    groups, checked = {}, set()
    for r in rows:
        key = r.operation_type, r.property_type
        if key not in groups:
            segment = listings[listings[P.SEGMENT] == key[0]]
            own = segment[segment.property_type == key[1]]
            groups[key] = (own if len(own) >= 20 else segment).u.to_numpy()
            checked.add(len(own) >= 20)
        u = groups[key]
        assert r.n_calibration == len(u)
        assert (r.low_usd, r.high_usd) == pytest.approx(tuple(np.quantile(u, [0.1, 0.9]) * r.predicted_price_usd), rel=1e-9)
    assert folder == "sf0.001" or checked == {True, False}
