"""Fixtures of the suite; `helpers` defines them next to the comparisons that tests import."""

from helpers import odd, sf001, sf01, spark

__all__ = ["odd", "sf001", "sf01", "spark"]
