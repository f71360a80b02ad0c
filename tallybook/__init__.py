"""Auditable order, cash and stock reporting over business events, built on Spark."""

from tallybook.session import configure, get_session

__all__ = ["configure", "get_session"]
