"""Rerunnable batch jobs that apply the plans, write to the warehouse and log their outcome."""
