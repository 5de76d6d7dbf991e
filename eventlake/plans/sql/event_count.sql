SELECT least(count(*), 10000) AS events FROM index_documents
