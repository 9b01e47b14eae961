"""Scheduling of concurrent fold fits: order of results, and largest first. The fit is a stand-in that sleeps."""

from __future__ import annotations

import threading
import time
from concurrent.futures import ThreadPoolExecutor

from tipoff.operators.folds import Fold
from tipoff.operators.models import fit_folds


def _folds(sizes):
    return [Fold(2000 + i, n, 10, 1.0, {}) for i, n in enumerate(sizes)]


class _Recorder:
    def __init__(self):
        self.lock = threading.Lock()
        self.rows = 0
        self.peak_rows = 0
        self.started = []

    def fit(self, fold):
        with self.lock:
            self.rows += fold.n_train
            self.peak_rows = max(self.peak_rows, self.rows)
            self.started.append(fold.season)
        time.sleep(0.05)
        with self.lock:
            self.rows -= fold.n_train
        return fold.season


def test_results_in_fold_order_and_largest_first():
    folds = _folds([100, 400, 300, 200])
    rec = _Recorder()
    assert fit_folds(rec.fit, folds, parallelism=1) == [2000, 2001, 2002, 2003]
    rec = _Recorder()
    assert fit_folds(rec.fit, folds, parallelism=8) == [2000, 2001, 2002, 2003]
    assert rec.started[0] == 2001


def test_calls_at_once_share_a_pool():
    folds = _folds([100] * 6)
    rec = _Recorder()
    with ThreadPoolExecutor(2) as pool, ThreadPoolExecutor(3) as calls:
        found = list(calls.map(lambda _: fit_folds(rec.fit, folds, pool=pool), range(3)))
    assert found == [[f.season for f in folds]] * 3 and rec.peak_rows == 200
