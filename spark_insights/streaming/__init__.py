"""Structured Streaming jobs that keep running state current as input files arrive.

Every job reads files with a declared schema, keeps its progress (and any operator
state) in a checkpoint folder, and writes each micro-batch's output to a new folder
``<table>/batch_id=<n>/attempt=<stamp>``. A batch re-run after a failure or restart
writes the same rows as a newer attempt; readers keep each batch's latest attempt, so
output is never doubled and no earlier output is deleted.
"""
