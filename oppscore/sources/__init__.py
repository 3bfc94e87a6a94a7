"""Readers of the input tables: targets, fact tables, raw signals, processed sheets, pages."""
