"""Structured Streaming jobs that keep the stores current as data lands.

Each job reads a landing folder as a file stream, does its work in
``foreachBatch`` with the same idempotent batch operators the batch jobs
use (append unseen keys, merge by latest arrival), and checkpoints its
progress, so a restart resumes after the last committed micro-batch and a
replayed micro-batch changes nothing.
"""
