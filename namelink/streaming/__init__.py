"""Streaming jobs. Each keeps its tables and checkpoint in a store and resumes from that checkpoint on restart.

No job sets a watermark, because records can arrive months late and none may be dropped.
"""
