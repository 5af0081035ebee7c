"""Intermediate results in the cluster's shared folder."""

from marquee.sources.checkpoints import saved

__all__ = ["saved"]
