"""Dataflow operators: DataFrame-to-DataFrame functions over keyed records."""
