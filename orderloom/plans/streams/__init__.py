"""Preconfigured replays of the landed input through the streaming queries."""
