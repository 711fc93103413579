"""Monthly centres against plain k-means over the same months."""

from collections import defaultdict

import numpy as np
import pytest

from sparkfit.plans.clustering import track_monthly_centres


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_months_continue_from_each_other(spark, data_dir, scale):
    base = f"{data_dir}/{scale}"
    places = defaultdict(dict)
    for row in spark.read.parquet(f"{base}/start_centres.parquet").collect():
        places[row.segment][row.cluster_id] = np.array(row.centre)
    months = defaultdict(list)
    for row in spark.read.parquet(f"{base}/feature_points.parquet").distinct().collect():
        if row.segment in places and row.features is not None and None not in row.features:
            if len(row.features) == len(next(iter(places[row.segment].values()))) and np.isfinite(row.features).all():
                months[row.observed_at.date().replace(day=1), row.segment].append(row.features)

    found = {(r.segment, r.month, r.cluster_id): r for r in track_monthly_centres(spark, base).collect()}
    wanted = 0
    for (month, segment), points in sorted(months.items()):
        points, start = np.array(points), dict(places[segment])
        centres = dict(start)
        for _ in range(5):
            ids = sorted(centres)
            nearest = np.array([((points - centres[c]) ** 2).sum(1) for c in ids]).argmin(0)
            members = {c: points[nearest == at] for at, c in enumerate(ids) if (nearest == at).any()}
            centres = {c: own.mean(0) for c, own in members.items()}
        for cluster, centre in centres.items():
            row, wanted = found[segment, month, cluster], wanted + 1
            assert row.size == len(members[cluster])
            assert row.centre == pytest.approx(list(centre))
            assert row.moved == pytest.approx(np.linalg.norm(centre - start[cluster]), abs=1e-9)
        places[segment].update(centres)
    assert len(found) == wanted
