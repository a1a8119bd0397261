"""Tests of the corpus jobs."""
