"""Sinks: report lines, text part files and saved counts."""

from charstats.sinks.report import STYLES, format_report, report_line, show_report, write_counts, write_report

__all__ = ["STYLES", "format_report", "report_line", "show_report", "write_counts", "write_report"]
