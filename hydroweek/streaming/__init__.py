"""Incremental loads with Structured Streaming.

Both jobs read landed files with ``trigger(availableNow=True)``: each run processes
what has arrived since the last one and stops. Progress lives in a checkpoint folder
under the shared folder, so a restarted run neither reapplies nor skips input.
No watermark is used: corrections may arrive months after their date and must still
be applied.
"""
