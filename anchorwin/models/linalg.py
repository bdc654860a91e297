"""Driver-side solves of model-sized linear systems.

The Newton steps of the Cox fit solve p-by-p systems on the driver. A
multi-threaded BLAS inside a process that also hosts a Spark driver can
stall, so the solves here first restrict the BLAS that NumPy loaded to
one thread. The systems are small (p is the number of encoded features),
so one thread costs little.
"""

from __future__ import annotations

import ctypes
import glob
import os

import numpy as np

_LIMITED = False

# Thread-count setters exported by the OpenBLAS builds NumPy ships with.
_SETTERS = ("scipy_openblas_set_num_threads64_", "scipy_openblas_set_num_threads",
            "openblas_set_num_threads64_", "openblas_set_num_threads")


def single_threaded_blas() -> None:
    """Limit the BLAS loaded by NumPy to one thread (once per process)."""
    global _LIMITED
    if _LIMITED:
        return
    _LIMITED = True
    libs_dir = os.path.join(os.path.dirname(os.path.dirname(np.__file__)), "numpy.libs")
    for path in glob.glob(os.path.join(libs_dir, "*openblas*")):
        try:
            lib = ctypes.CDLL(path)
        except OSError:
            continue
        for name in _SETTERS:
            setter = getattr(lib, name, None)
            if setter is not None:
                setter(ctypes.c_int(1))
                return


def solve(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    single_threaded_blas()
    return np.linalg.solve(a, b)


def inverse(a: np.ndarray) -> np.ndarray:
    single_threaded_blas()
    return np.linalg.solve(a, np.eye(a.shape[0]))
