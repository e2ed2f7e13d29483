"""Rerunnable, restartable batch jobs composed from operators and stores."""
