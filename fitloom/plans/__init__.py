"""End-to-end study pipelines that turn raw input into a report and supporting tables."""
