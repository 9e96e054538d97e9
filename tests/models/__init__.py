"""Unoptimized Python reference implementations, written from the specs of jobs that SQL cannot express."""
