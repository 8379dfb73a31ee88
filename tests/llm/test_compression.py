import numpy as np
import zstandard

from tessera.llm import compression


def test_curve_matches_shares():
    x = np.repeat([0.0, 1.0], 1000)
    y = np.r_[np.arange(1000) < 200, np.arange(1000) < 900].astype(int)
    offset, slope = compression.fit_curve(x, y)
    share = lambda at: 1 / (1 + np.exp(-(offset + slope * at)))
    assert abs(share(0) - 0.2) < 0.01 and abs(share(1) - 0.9) < 0.01
