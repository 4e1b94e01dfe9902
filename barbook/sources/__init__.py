"""Readers for delivered bars, raw CSV delivery objects and bucket listings."""
