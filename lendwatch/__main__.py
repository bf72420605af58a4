from lendwatch.cli import main

main()
