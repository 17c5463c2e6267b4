"""Incremental attendance reports over a stream of attendance marks."""
