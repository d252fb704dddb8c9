"""Spark jobs that clean, model, audit and analyse the exports of a web shop and its mailer."""

__version__ = "0.2.0"
