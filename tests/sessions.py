"""Test helpers for overriding Spark config, tracking jobs and injecting failures."""

import uuid
from contextlib import contextmanager
from unittest.mock import patch


class SimulatedCrash(Exception):
    """Raised to simulate a crash in tests."""


@contextmanager
def configured(spark, settings):
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


@contextmanager
def counting_jobs(spark):
    """Yield a list that is populated on exit with the IDs of Spark jobs started in the block."""
    sc = spark.sparkContext
    group_id = uuid.uuid4().hex
    job_ids = []
    sc.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        yield job_ids
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    job_ids += sc.statusTracker().getJobIdsForGroup(group_id)


def crash_after(target, func_name):
    """Patch a function to raise SimulatedCrash after the original call completes."""
    original = getattr(target, func_name)

    def call_then_raise(*args, **kwargs):
        original(*args, **kwargs)
        raise SimulatedCrash

    return patch.object(target, func_name, call_then_raise)
