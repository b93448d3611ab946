"""Sources and sinks: table writes with replace/truncate/append, CSV and JSON-lines
exports, landed response bodies and landing-folder audits."""
