"""Batch jobs that move data between lakehouse layers and perform table maintenance."""
