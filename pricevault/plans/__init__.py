"""Whole jobs composed from sources and operators: backfills, the daily load and replays."""
