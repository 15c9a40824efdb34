"""Structured Streaming jobs: continuous feed landing, team-season totals with
corrections, marks reports and squad-table extraction.

Every job reads a folder where Parquet files arrive, keeps its progress and
state under a checkpoint folder, and is run with an ``availableNow`` trigger
(process what has arrived, then stop) or a processing-time trigger. Restarting
with the same checkpoint resumes where the previous run stopped.
"""
