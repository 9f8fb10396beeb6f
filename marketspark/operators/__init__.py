"""Relational operators over ticks, bars, quotes and profiles."""
