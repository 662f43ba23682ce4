"""Preparation of text corpora for language-model training.

Each module is one operator: a function from DataFrames to a DataFrame that
names its id and text columns, keeps every input row it does not say it
removes, and works on whole texts.  ``queries`` holds ready-made jobs over a
folder of tables.

* ``repetition``       quality rules from repeated passages inside a text
* ``byte_model``       corpus-trained byte prediction (PPM) scores
* ``fingerprints``     SimHash near-duplicate groups
* ``shared_passages``  removal of passages seen in an earlier document
* ``tool_calls``       linked, ordered and validated tool calls of chats
* ``toxicity``         convolutional text classifier
* ``packing``          documents packed into fixed-length token sequences
* ``contamination``    benchmark items hidden in documents
* ``licenses``         licence notices found in documents
* ``warc``             web archive writer and reader
"""
