"""Operators that prepare text corpora for training language models."""

from worklens.session import ship_by_value

ship_by_value(__name__)
