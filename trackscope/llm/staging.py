"""Intermediate tables in the cluster's shared folder, so that a lost executor costs no rework."""

from trackscope.plans.workspace import stage

__all__ = ["stage"]
