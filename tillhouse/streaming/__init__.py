"""Structured Streaming versions of the warehouse load."""

from tillhouse.streaming.first_lines import first_line_stream, start_first_lines

__all__ = [
     "first_line_stream",
     "start_first_lines",
    
]
