-- uses: parsed_documents
SELECT * FROM parsed_documents WHERE wrapper IS NULL
