"""Tests that library code is pickled by value, so executors do not need it installed."""

import pkgutil
import subprocess
import sys
from importlib import import_module

from pyspark import cloudpickle

import lessonlens


def test_all_callables_unpickle_without_package_installed(tmp_path):
    module_infos = pkgutil.walk_packages(lessonlens.__path__, "lessonlens.")
    modules = [
        import_module(module.name)
        for module in module_infos
        if "__main__" not in module.name
    ]
    callables = [
        member
        for module in modules
        for member in vars(module).values()
        if callable(member) and getattr(member, "__module__", None) == module.__name__
    ]
    script = "import pickle, sys; print(len(pickle.load(sys.stdin.buffer)))"
    command = [sys.executable, "-E", "-c", script]
    stdout = subprocess.check_output(
        command, input=cloudpickle.dumps(callables), cwd=tmp_path
    )
    assert int(stdout) == len(callables) > 100
