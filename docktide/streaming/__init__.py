"""Structured Streaming jobs that keep tables current as files arrive.

Each takes a session, the folder to watch, the folder to write and a ``Schedule``. Run again on the same
output folder, a job resumes where it stopped.
"""
